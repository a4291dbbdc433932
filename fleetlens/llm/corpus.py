"""Input preparation shared by all text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_text_columns(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, sanitized `text` and `extra_cols` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a single-file input that has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        len(df.inputFiles()) == 1 and df.rdd.getNumPartitions() < parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df


def in_fold(fold: int, fold_count: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `fold_count`, equals `fold`. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % fold_count == fold, F.lit(False)
    )
