"""Fleet-wide approximate percentiles and distinct counts, using sketches that merge across tasks and days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.logic import code_to_label
from fleetlens.operators.sessions import SESSION_KEYS

# 2^14 HyperLogLog (HLL) registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_SKETCH_COLUMNS = ["hosts", "statements"]


def elapsed_percentiles(captures: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate request duration percentiles per server and fleet-wide, with a relative rank error of 1/`accuracy`."""
    requests = captures.filter(~F.col("is_collector") & F.col("elapsed_ms").isNotNull())
    summary = (
        requests.select(*SESSION_KEYS, F.abs("elapsed_ms").alias("millis"))
        .distinct()
        .rollup("server")
        .agg(
            code_to_label(F.grouping_id(), {0: "server", 1: "fleet"}).alias("scope"),
            F.count("*").alias("samples"),
            F.percentile_approx("millis", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
            F.max("millis").alias("max_ms"),
        )
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return summary.select("scope", "server", "samples", *quantile_columns, "max_ms")


def daily_caller_sketches(captures: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the capture count and HLL sketches of distinct hosts and statements per client and day."""

    def build_sketch(value: Column) -> Column:
        # Hash the value first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
        )

    capture_sketches = (
        captures.filter(~F.col("is_collector"))
        .groupBy("server", "captured_at")
        .agg(
            build_sketch(F.lower("host_name")).alias("hosts"),
            build_sketch(F.col("query_hash")).alias("statements"),
        )
    )
    return (
        capture_sketches.join(servers.select("server", "client"), "server", "left")
        .groupBy("client", F.col("captured_at").cast("date").alias("capture_date"))
        .agg(
            F.count("*").alias("captures"),
            *(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
        )
    )


def estimate_distinct_callers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct hosts and statements per client from `daily_caller_sketches`, by day and across all days."""
    return (
        daily_sketches.groupingSets(
            [["client", "capture_date"], ["client"]], "client", "capture_date"
        )
        .agg(
            code_to_label(F.grouping_id(), {0: "day", 1: "all"}).alias("scope"),
            F.sum("captures").alias("captures"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _SKETCH_COLUMNS
            ),
        )
        .select("scope", "client", "capture_date", "captures", *_SKETCH_COLUMNS)
    )
