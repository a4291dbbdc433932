"""Health, capacity, session and retention analytics for a fleet of database servers, on Spark."""

from fleetlens.session import build_session
from fleetlens.sources.exports import Exports
from fleetlens.sources.table import Table

__all__ = ["Exports", "Table", "build_session"]
