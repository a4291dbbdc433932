"""Helpers for measuring how many rows a query plan scans."""

from __future__ import annotations

from pyspark.sql import DataFrame


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the plan and sum the output rows of its scan nodes. AQE must be disabled, as it hides those nodes."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        scans.apply(index).metrics().get("numOutputRows")
        for index in range(scans.size())
    )
    return sum(metric.get().value() for metric in metrics if metric.isDefined())
