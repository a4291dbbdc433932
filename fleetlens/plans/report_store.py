"""Storage for the output tables of report runs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import moment
from fleetlens.session import run_concurrently
from fleetlens.sources.table import Table


@dataclass(frozen=True)
class ReportStore:
    """Report tables under `folder` that store one run per `grain` period, with the run time in the `as_of` column."""

    spark: SparkSession
    folder: str
    as_of: datetime
    grain: str = "second"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite this run's period in table `name` and return the stored rows."""
        table = Table(self.spark, f"{self.folder}/{name}", "as_of", self.grain)
        run_periods = {table.period_of(self.as_of)}
        table.replace(df.withColumn("as_of", moment(self.as_of)), run_periods)
        return table.read(run_periods).select(*df.columns)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda name: self.publish(name, tables[name]), tables
                ),
            )
        )
