"""DuckDB SQL equivalents of the queries, written against views named after the exports."""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("fleetlens.queries") / "sql"


def has_sql_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_statement(name: str) -> str:
    """Load `sql/<name>.sql`, recursively inlining each `${other}` reference as a subquery."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: f"(\n{load_sql_statement(match[1])})", sql
    )
