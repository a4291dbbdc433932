"""Scratch storage for the intermediate tables of multi-step jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import get_shuffle_partitions, new_work_dir
from fleetlens.sources.files import FileStore

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchStorage:
    """Intermediate Parquet tables stored under `spark.checkpoint.dir`, where they survive executor loss.

    A materialized step is never recomputed, so its shuffle files are cleaned up immediately. Peak shuffle disk
    usage is therefore that of the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark, self._label = spark, label
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        path = new_work_dir(self._spark, self._label)
        with _override_conf(self._spark, _SHUFFLE_CLEANUP, "true"):
            # A single row can be several megabytes, so check the page size after every row.
            df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
        stored_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[stored_df] = path
        return stored_df

    def store_in_buckets(self, df: DataFrame, key: str) -> DataFrame:
        """Like `store`, but bucket by `key` so that later joins and cogroups on that key avoid a shuffle."""
        path = FileStore(self._spark, new_work_dir(self._spark, self._label)).uri
        table_name = f"fleetlens_{uuid.uuid4().hex}"
        writer = df.repartition(get_shuffle_partitions(df), key).write.bucketBy(
            get_shuffle_partitions(df), key
        )
        with _override_conf(self._spark, _SHUFFLE_CLEANUP, "true"):
            writer.option("parquet.page.size.row.check.min", 1).saveAsTable(
                table_name, "parquet", path=path
            )
        # Spark reads bucketing metadata only from the catalog. Dropping the table is safe: the DataFrame
        # retains the metadata, and an external table's files are not deleted.
        stored_df = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        self._paths[stored_df] = path
        return stored_df

    def replace(self, table: DataFrame, df: DataFrame) -> DataFrame:
        """Store `df` as the result of the next iteration, then drop the `table` it was computed from."""
        stored_df = self.store(df)
        self.drop(table)
        return stored_df

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables stored by this instance. Later steps must not read them."""
        for table in tables:
            _delete_directory(self._spark, self._paths.pop(table))

    def clear(self) -> None:
        self.drop(*self._paths)


class ScratchDirectory:
    """A new subdirectory of `spark.checkpoint.dir`. The current run owns its contents and can safely delete them."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self.path = new_work_dir(spark, label)

    def remove(self, directory: str) -> None:
        if not directory.startswith(f"{self.path}/") or ".." in directory.removeprefix(
            self.path
        ):
            raise ValueError(f"{directory} is not inside {self.path}")
        _delete_directory(self._spark, directory)


def _delete_directory(spark: SparkSession, directory: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
