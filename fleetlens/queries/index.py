"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlens.queries import (
    backups,
    capacity,
    health,
    jobs,
    logs,
    replication,
    retention,
    sessions,
    slow_queries,
    waits,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        backups,
        capacity,
        health,
        jobs,
        logs,
        replication,
        retention,
        sessions,
        slow_queries,
        waits,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
