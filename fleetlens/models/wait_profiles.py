"""Cluster servers by wait profile to find shared bottlenecks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.waits import WAIT_CATEGORIES, in_category, wait_intervals
from fleetlens.session import materialize, run_concurrently

SHARE_COLUMNS = [f"{category}_share" for category in WAIT_CATEGORIES]
PROFILES_PER_TASK = 200_000


def wait_profiles(wait_stats: DataFrame) -> DataFrame:
    """Return each wait category's share of total resource wait time per server."""
    resource_waits = wait_stats.filter(F.greatest(*map(in_category, WAIT_CATEGORIES)))
    totals = (
        wait_intervals(resource_waits)
        .groupBy("server")
        .agg(
            F.sum("wait_ms").alias("total"),
            *(
                F.sum(
                    F.when(in_category(category), F.col("wait_ms")).otherwise(0)
                ).alias(category)
                for category in WAIT_CATEGORIES
            ),
        )
    )
    shares = (
        (F.col(category) / F.col("total")).alias(share_col)
        for category, share_col in zip(WAIT_CATEGORIES, SHARE_COLUMNS)
    )
    return totals.filter(F.col("total") > 0).select("server", *shares)


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, num_inits: int = 5
) -> DataFrame:
    """Assign `cluster_no` with k-means, using the best of `num_inits` initializations to avoid poor local optima."""
    profiles = materialize(profiles)
    points = profiles.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("servers"))
    num_points = points.count()
    if num_points <= num_clusters:
        centers = [tuple(row) for row in points.select(*SHARE_COLUMNS).collect()]
    else:
        centers = _fit_best_centers(points, num_points, num_clusters, num_inits)
    return profiles.withColumn(
        "cluster_no", _nearest_center_index(sorted(centers)) if centers else F.lit(0)
    )


def _fit_best_centers(
    points: DataFrame, num_points: int, num_clusters: int, num_inits: int
) -> list[tuple[float, ...]]:
    # Initial centers are sampled per partition, so partition and sort deterministically for reproducible results.
    partitioned = points.repartition(
        num_points // PROFILES_PER_TASK + 1, *SHARE_COLUMNS
    ).sortWithinPartitions(*SHARE_COLUMNS)
    training_df = materialize(
        partitioned.select(
            array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"), "servers"
        )
    )

    def fit(seed: int):
        return KMeans(
            k=num_clusters,
            seed=seed,
            weightCol="servers",
            initSteps=3,
            maxIter=100,
            tol=1e-4,
        ).fit(training_df)

    models = run_concurrently(points.sparkSession, fit, range(num_inits))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return [tuple(center.tolist()) for center in best_model.clusterCenters()]


def _nearest_center_index(centers: Sequence[Sequence[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                (F.col(name) - value) ** 2 for name, value in zip(SHARE_COLUMNS, center)
            )
            for center in centers
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
