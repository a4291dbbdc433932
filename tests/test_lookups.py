"""Tests that session lookups avoid partition skew when one server has a third of the rows and auto-broadcast is off."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import sessions
from fleetlens.operators.ordered import SKEW_THRESHOLD_CONF
from tests.fleet import JOB_A

NUM_ROWS = 24_000


@pytest.mark.parametrize("found", ["job_name", "group_name", "database_name"])
def test_lookup_distributes_skewed_server_across_partitions(
    spark, fleet, configure, found
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure(SKEW_THRESHOLD_CONF, 500)
    row_id = F.col("id")
    template = fleet("session_captures")
    captures = spark.range(NUM_ROWS).withColumns(
        {
            **{
                field.name: F.lit(None).cast(field.dataType)
                for field in template.schema
            },
            "server": F.when(row_id % 3 == 0, "a").otherwise(
                (row_id % 1000).cast("string")
            ),
            "session_id": row_id,
            "program_name": F.when(
                row_id % 2 == 0, f"{'0x':>31}{JOB_A.hex()} : Step 1)"
            ).otherwise("short"),
            "workload_group": F.when(row_id % 2 == 0, 1),
            "database_id": F.when(row_id % 2 == 0, 5).cast("long"),
        }
    )
    servers = fleet(
        "fleet_servers", {"workload_groups": [{"group_id": 1, "name": "default"}]}
    )
    result = {
        "job_name": lambda: sessions.with_job_program(
            captures, fleet("agent_jobs", {})
        ),
        "group_name": lambda: sessions.with_resources(
            captures, fleet("plan_cache", {"query_stats": [{}]}), servers
        ),
        "database_name": lambda: sessions.with_database(
            captures, fleet("server_databases", {})
        ),
    }[found]()
    count_exprs = F.count("*").alias("rows"), F.count(found).alias("hits")
    partition_stats = result.groupBy(F.spark_partition_id()).agg(*count_exprs).collect()
    assert (
        sum(stats.rows for stats in partition_stats),
        sum(stats.hits for stats in partition_stats),
    ) == (NUM_ROWS, NUM_ROWS / 6)
    assert max(stats.rows for stats in partition_stats) < 1.6 * NUM_ROWS / 8
