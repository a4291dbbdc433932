"""Spark session setup, the shared checkpoint directory and the library's tuning settings."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One server can dominate a feed, so splitting a skewed join is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch needs more generated classes than the default cache holds, and would recompile them each time.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("fleetlens").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetlens-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs without an explicit output path."""
    return f"{get_checkpoint_dir(spark)}/fleetlens/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to Parquet and read it back. Use this instead of `materialize` in iterative algorithms.

    A checkpoint keeps the plan's size estimate, which every self-join squares until planning stalls.
    Parquet files report their actual size, so joins also get cheaper as the data shrinks between iterations.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_observed_counts(observation: Observation) -> list[int] | None:
    """Return a completed action's observed metrics, or None if Spark pruned that part of the plan as empty."""
    return list(observation.get.values()) if observation._jo.getRow().length() else None


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job.

    The estimate is based on file sizes and assumes that filters and aggregations do not reduce the data.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `estimated_bytes` is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def split_bytes(spark: SparkSession) -> int:
    """How much of the input files one task reads: `spark.sql.files.maxPartitionBytes`."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
