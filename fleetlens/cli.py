"""Command-line interface. Each subcommand's options and defaults are derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, time, timedelta

from fleetlens.commands import COMMANDS, STREAMS
from fleetlens.operators.snapshot import SessionThresholds, SleepingSessionMode
from fleetlens.plans.health_report import OPTIONAL_SECTIONS
from fleetlens.plans.layout import DATED_EXPORTS
from fleetlens.queries.index import QUERIES
from fleetlens.session import build_session
from fleetlens.sources.exports import FORMAT_OPTIONS, Exports
from fleetlens.sources.table import PARTITION_GRAINS

MINIMUM_FIELDS = [field.name for field in fields(SessionThresholds)]


def utc_time(text: str) -> datetime:
    value = (
        datetime.now(UTC).replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def minimum(text: str) -> tuple[str, int]:
    name, _, value = text.partition("=")
    if name not in MINIMUM_FIELDS:
        raise argparse.ArgumentTypeError(
            f"{name} is not one of {', '.join(MINIMUM_FIELDS)}"
        )
    return name, int(value)


OPTIONS: dict[str, dict] = {
    "archive": {"help": "path of the archive table"},
    "as_of": {
        "type": utc_time,
        "help": "ISO time of the run, UTC unless it has an offset, or 'now'",
    },
    "audit": {"help": "folder of the audit tables"},
    "batch_bytes": {
        "type": int,
        "help": "bytes of each export's files that one micro-batch takes",
    },
    "buckets": {"type": int, "help": "number of buckets of the sessions"},
    "counter_name": {"help": "name of the performance counter"},
    "cutoff_pct": {"type": float, "help": "share of the wait time to explain"},
    "dates": {"type": int, "help": "number of snapshot dates to show"},
    "day": {"type": date.fromisoformat, "help": "ISO date to work on"},
    "days": {"type": int, "help": "days of history to keep"},
    "delay": {
        "type": seconds,
        "help": "seconds that the watermark stays behind the latest capture",
    },
    "drives": {"help": "output folder of load-drive-files"},
    "events": {"help": "output folder of load-event-files"},
    "every": {"type": seconds, "help": "seconds between micro-batches"},
    "extra": {"nargs": "+", "choices": OPTIONAL_SECTIONS, "help": "further sections"},
    "files": {"help": "path of the input files"},
    "free_pct": {
        "type": float,
        "help": "headroom to leave, as a percentage of the used space",
    },
    "grain": {
        "choices": PARTITION_GRAINS,
        "help": "length of the periods that the table is split into",
    },
    "histories": {"help": "output folder of the wait and counter collectors"},
    "ignore": {
        "nargs": "*",
        "help": "wait types to ignore in place of the benign ones",
    },
    "job": {"choices": STREAMS, "help": "streaming job"},
    "label": {"help": "name that the report's subject starts with"},
    "location": {"help": "folder of the monitoring database"},
    "min_free_pct": {
        "type": float,
        "help": "free percentage under which a volume alerts",
    },
    "minimums": {
        "nargs": "+",
        "type": minimum,
        "metavar": "NAME=N",
        "help": f"any of {', '.join(MINIMUM_FIELDS)}",
    },
    "months": {"type": int, "help": "calendar months that stay in the table"},
    "most_ahead": {
        "type": seconds,
        "help": "seconds that a capture may be dated after its file was written",
    },
    "name": {"help": "name in the session's catalog"},
    "names": {"nargs": "+", "help": "job names"},
    "object_name": {"help": "object that the performance counter belongs to"},
    "only": {"nargs": "+", "choices": DATED_EXPORTS, "help": "exports to copy"},
    "order": {"help": "sort key, such as 'request cpu time' or 'grant'"},
    "output": {"help": "folder to write to"},
    "query": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": ", ".join(sorted(QUERIES)),
    },
    "servers": {"nargs": "+", "help": "server names"},
    "show": {
        "nargs": "+",
        "choices": ["outer_command", "live_plan", "actual_parameters", "expert"],
        "help": "further columns",
    },
    "sleeping": {
        "type": SleepingSessionMode,
        "help": f"idle sessions to show: {', '.join(mode.value for mode in SleepingSessionMode)}",
    },
    "sql": {"help": "Spark SQL statement"},
    "table": {"help": "path of the table"},
    "time_column": {"help": "column that tells a row's age"},
    "time_format": {"help": "Spark pattern of the event times"},
    "top": {"type": int, "help": "length of the top lists"},
    "until": {
        "type": utc_time,
        "help": "ISO time after which rows are left for a later run",
    },
    "value": {"help": "name of the column for the counter's value"},
    "window": {
        "nargs": 2,
        "type": time.fromisoformat,
        "metavar": ("FROM", "TO"),
        "help": "local times of day",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetlens", description="Analytics for a fleet of database servers."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(handler).parameters.values():
            if parameter.name == "exports":
                subparser.add_argument(
                    "--exports", required=True, help="folder of the exports"
                )
                subparser.add_argument(
                    "--format",
                    choices=FORMAT_OPTIONS,
                    default="parquet",
                    help="their file format",
                )
            elif parameter.name != "spark":
                flag = f"--{parameter.name.replace('_', '-')}"
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    required=is_required,
                    default=parameter.default,
                    **OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    handler = COMMANDS[arguments.pop("command")]
    spark = build_session()
    if "exports" in arguments:
        arguments["exports"] = Exports(
            spark, arguments["exports"], arguments.pop("format")
        )
    else:
        arguments["spark"] = spark
    handler(**arguments)
