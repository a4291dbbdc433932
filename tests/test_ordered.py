from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.operators.keyed import join_summary
from fleetlens.operators.ordered import (
    SKEW_THRESHOLD_CONF,
    WindowColumns,
    detect_skewed_groups,
    with_row_numbers,
    running,
)
from tests.fleet import create_df

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "b", "c", None]),
        st.none() | st.integers(-9, 9),
    ),
    min_size=40,
    max_size=120,
)


@pytest.mark.parametrize("threshold", [0, 15, 1000])
@settings(max_examples=4)
@given(ROWS)
def test_running_columns_match_reference_implementation(
    spark, configure, threshold, pairs
):
    configure(SKEW_THRESHOLD_CONF, threshold)
    distinct_rows = [(key, i, value) for i, (key, value) in enumerate(pairs)]
    expected = set()
    for _, group in groupby(
        sorted(distinct_rows, key=lambda row: (str(row[0]), -row[1])),
        key=lambda row: row[0],
    ):
        total, last = 0, None
        for position, row in enumerate(group, start=1):
            expected.add((*row, position, total, last))
            if row[2] is not None:
                total, last = total + row[2], row[2]

    df = create_df(
        spark, "key string, at int, value int", distinct_rows + distinct_rows[::3]
    )
    window_columns = WindowColumns(
        [F.desc("at")],
        position="n",
        sums={"total": F.col("value")},
        latest={"last": F.col("value")},
    )
    result = running(
        df, detect_skewed_groups(df, ["key"]), window_columns, drop_copies=True
    ).collect()
    assert len(result) == len(expected)
    assert set(map(tuple, result)) == expected


def test_skewed_group_is_distributed_across_partitions(spark, configure):
    configure(SKEW_THRESHOLD_CONF, 1000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    )
    groups = detect_skewed_groups(df, ["key"])
    skewed_df = (
        with_row_numbers(df, groups, n=["id"])
        .withColumn("task", F.spark_partition_id())
        .filter("key = -1")
    )

    assert len(groups.oversized) == 1
    assert skewed_df.filter(F.col("n") != F.col("id") / 3 + 1).isEmpty()
    assert skewed_df.groupBy("task").count().agg(F.max("count")).first()[0] < 15_000


def test_skewed_group_count_is_bounded(spark, configure):
    configure(SKEW_THRESHOLD_CONF, 1)
    assert (
        len(
            detect_skewed_groups(
                spark.range(1000).withColumn("key", F.col("id") % 100), ["key"]
            ).oversized
        )
        == 8
    )


def test_join_summary_allows_aqe_skew_join_optimization(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(60_000, numPartitions=8).withColumn("key", key)
    joined_df = join_summary(
        df, df.groupBy("key").agg(F.max("id").alias("top")), ["key"]
    )

    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("threshold", [0, 1000])
def test_rows_with_same_sort_key_are_deduplicated_regardless_of_skew(
    spark, configure, threshold
):
    configure(SKEW_THRESHOLD_CONF, threshold)
    df = create_df(
        spark, "key string, at int, value int", [("a", 1, 1), ("a", 1, 2), ("a", 2, 3)]
    )
    result = running(
        df,
        detect_skewed_groups(df, ["key"]),
        WindowColumns(["at"], position="n"),
        drop_copies=True,
    )
    assert sorted((row.at, row.n) for row in result.collect()) == [(1, 1), (2, 2)]
