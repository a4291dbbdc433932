"""Statement text extraction, plan parameter parsing and top statements by CPU usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import integer_divide
from fleetlens.functions.plan_xml import (
    get_changed_parameters,
    format_parameters,
    parse_plan_parameters,
)
from fleetlens.functions.text import concat, array_join_or_null
from fleetlens.operators.keyed import join_summary, first_per_key, top_n_per_key

BATCH_KEYS = ["server", "sql_handle"]
PLAN_KEYS = [*BATCH_KEYS, "plan_handle"]
OUTER_COMMAND_LENGTH = 4000

# Leading byte ranges of the high and low surrogates in UTF-16BE.
_FIRST_HALF = (b"\xd8", b"\xdb")
_SECOND_HALF = (b"\xdc", b"\xdf")
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def outer_command() -> Column:
    """Return the command sent by the client, truncated for display in reports."""
    return F.substring("input_buffer", 1, OUTER_COMMAND_LENGTH).alias("outer_command")


def with_statement(
    requests: DataFrame, plan_cache: DataFrame, handle_col: str = "sql_handle"
) -> DataFrame:
    """Add `statement_text` by slicing the cached batch for `handle_col` at the request's offsets.

    Offsets are in UTF-16 bytes, and an end offset of -1 means the end of the text. Missing or invalid offsets
    fall back to the whole batch. A surrogate pair split by an offset becomes U+FFFD.
    """
    batches = plan_cache.select(
        "server", F.col("sql_handle").alias(handle_col), "batch_text"
    ).dropDuplicates(["server", handle_col])
    statement_bytes = _slice_utf16(
        F.col("batch_text"), F.col("start_offset"), F.col("end_offset")
    )
    return (
        join_summary(requests, batches, ["server", handle_col])
        .withColumn("_units", statement_bytes)
        .withColumn(
            "statement_text", F.coalesce(_decode_utf16(F.col("_units")), "batch_text")
        )
        .drop("_units", "batch_text")
    )


def _slice_utf16(text: Column, start: Column, end: Column) -> Column:
    """Return the UTF-16 code units between two inclusive byte offsets, or null if the offsets are invalid."""
    first_byte = integer_divide(start, 2) * 2
    max_bytes = F.lit(2**31 - 2)
    byte_count = F.when(end == -1, max_bytes).otherwise(
        F.least(integer_divide(end, 2) * 2 + 2 - first_byte, max_bytes)
    )
    code_units = F.substring(
        F.encode(text, "UTF-16BE"), (first_byte + 1).cast("int"), byte_count.cast("int")
    )
    return F.when((start >= 0) & ((end == -1) | (end >= start)), code_units)


def _decode_utf16(code_units: Column) -> Column:
    """Decode UTF-16BE, replacing a lone surrogate at either end because `decode` would fail on it."""
    trim_start = (
        F.substring(code_units, 1, 1).between(*map(F.lit, _SECOND_HALF)).cast("int")
    )
    trim_end = (
        F.substring(code_units, -2, 1).between(*map(F.lit, _FIRST_HALF)).cast("int")
    )
    decoded = F.decode(
        F.substring(
            code_units,
            1 + 2 * trim_start,
            F.length(code_units) - 2 * (trim_start + trim_end),
        ),
        "UTF-16BE",
    )
    return F.concat(
        F.repeat(F.lit(_REPLACEMENT_CHAR), trim_start),
        decoded,
        F.repeat(F.lit(_REPLACEMENT_CHAR), trim_end),
    )


def cached_plans(plan_cache: DataFrame) -> DataFrame:
    """Return each cached plan with its XML and compiled parameter values."""
    return (
        plan_cache.select(*BATCH_KEYS, F.inline("plans"))
        .dropDuplicates(PLAN_KEYS)
        .withColumn(
            "items", format_parameters(parse_plan_parameters(F.col("plan_xml")))
        )
        .withColumns(
            {
                "parameter_count": F.size("items"),
                "parameter_info": array_join_or_null(F.col("items"), ", "),
            }
        )
        .drop("items")
    )


def with_live_parameters(sessions: DataFrame) -> DataFrame:
    """Add the compiled and actual parameter values of each live plan, and how many of them differ."""
    parameters = F.col("_parameters")
    return (
        sessions.withColumn(
            "_parameters", parse_plan_parameters(F.col("live_plan_xml"))
        )
        .withColumns(
            {
                "_items": format_parameters(parameters, with_actual=True),
                "live_changed_count": F.size(
                    format_parameters(
                        get_changed_parameters(parameters), with_actual=True
                    )
                ),
            }
        )
        .withColumns(
            {
                "live_parameter_count": F.size("_items"),
                "live_parameter_info": array_join_or_null(F.col("_items"), ", "),
            }
        )
        .drop("_parameters", "_items")
    )


def get_statement_executions(captures: DataFrame) -> DataFrame:
    """Return the latest capture of each statement execution. Counters are cumulative, so it holds the totals."""
    execution_keys = ["server", "query_hash", "session_id", "start_time"]
    return first_per_key(
        _filter_requests(captures), execution_keys, [F.desc("captured_at")]
    )


def _filter_requests(captures: DataFrame) -> DataFrame:
    return captures.filter(
        ~F.col("is_collector")
        & F.col("query_hash").isNotNull()
        & F.col("start_time").isNotNull()
    )


def eviction_command(plan_handle: Column | str) -> Column:
    """Build the command an administrator can run to evict a plan from the cache."""
    return concat("DBCC FREEPROCCACHE (0x", F.hex(plan_handle), ");")


def top_statements(captures: DataFrame, top: int = 10) -> DataFrame:
    """Return each server's top statements by CPU usage, with the number of servers each was seen on."""
    totals = (
        get_statement_executions(captures)
        .groupBy("server", "query_hash")
        .agg(
            F.count("*").alias("executions"),
            *(
                F.sum(F.coalesce(name, F.lit(0))).alias(name)
                for name in ("cpu_ms", "logical_reads")
            ),
            F.max(F.abs("elapsed_ms")).alias("max_elapsed_ms"),
            F.count_distinct("plan_handle").alias("plans"),
        )
    )
    server_counts = (
        _filter_requests(captures)
        .groupBy("query_hash")
        .agg(F.count_distinct("server").alias("fleet_servers_seen"))
    )
    top_by_cpu = top_n_per_key(
        totals, ["server"], [F.desc("cpu_ms"), "query_hash"], top, "cpu_rank"
    )
    return join_summary(top_by_cpu, server_counts, ["query_hash"]).select(
        "server",
        "cpu_rank",
        F.hex("query_hash").alias("query_hash"),
        *totals.columns[2:],
        "fleet_servers_seen",
    )
