"""Replication status and topology for availability groups, log shipping and mirroring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.logic import is_true
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.keyed import join_summary

LOG_SHIPPING_KEYS = [
    "primary_server",
    "primary_database_id",
    "secondary_server",
    "secondary_database_id",
]


def replica_status(databases: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the sync state, queue sizes and lag of every secondary database replica, as reported by each server."""
    secondary_states = databases.select(
        "server", "database_id", "database_name", F.inline("replica_states")
    ).filter(~F.col("is_primary"))
    replicas = servers.select("server", "ag_groups", F.inline("replicas")).select(
        "server",
        "replica_id",
        F.explode(
            F.filter("ag_groups", lambda group: group["group_id"] == F.col("group_id"))
        ).alias("group"),
        "replica_server",
        "availability_mode",
        "failover_mode",
    )
    return secondary_states.join(replicas, ["server", "replica_id"]).select(
        "server",
        "database_id",
        "replica_id",
        "database_name",
        F.col("group.name").alias("group_name"),
        F.col("group.primary_replica").alias("primary_server"),
        F.col("replica_server").alias("secondary_server"),
        "availability_mode",
        "failover_mode",
        "sync_state",
        "sync_health",
        "suspend_reason",
        "send_queue_kb",
        "send_rate",
        "redo_queue_kb",
        "redo_rate",
        "lag_seconds",
    )


def read_intent_databases(databases: DataFrame, servers: DataFrame) -> DataFrame:
    """Return databases on read-only secondary replicas, excluding servers that are primary for any group."""
    is_primary = is_true(F.array_contains("ag_groups.primary_replica", F.col("server")))
    read_only_replicas = (
        servers.filter(~is_primary)
        .select("server", F.inline("replicas"))
        .filter(
            (F.col("replica_server") == F.col("server"))
            & (F.col("secondary_connections") == "READ_ONLY")
        )
    )
    return databases.join(read_only_replicas, ["server", "replica_id"]).select(
        "server", "database_id", "database_name", "replica_id", "group_id"
    )


def log_shipping_status(
    databases: DataFrame, max_latency_minutes: int = 60
) -> DataFrame:
    """Join log-shipping primaries to secondaries on primary server and database name, and classify restore health."""
    database_key = F.lower("database_name").alias("database_key")
    primaries = databases.filter(F.col("ls_primary").isNotNull()).select(
        F.col("server").alias("primary_server"),
        database_key,
        F.col("database_id").alias("primary_database_id"),
        "database_name",
        "ls_primary.*",
    )
    secondaries = databases.select(
        F.col("server").alias("secondary_server"),
        database_key,
        F.col("database_id").alias("secondary_database_id"),
        "ls_monitor.*",
    )
    status = (
        F.when(F.col("last_restored_at").isNull(), "Restore Not Happening")
        .when(
            F.col("latency_minutes") > max_latency_minutes,
            f"Restore Lagging (>{max_latency_minutes} mins)",
        )
        .otherwise("Healthy")
    )
    return primaries.join(secondaries, ["primary_server", "database_key"]).select(
        *LOG_SHIPPING_KEYS,
        "database_name",
        "backup_share",
        "last_backup_file",
        "last_backup_at",
        "last_copied_at",
        "last_restored_file",
        "last_restored_at",
        "latency_minutes",
        status.alias("status"),
    )


def mirroring_status(databases: DataFrame) -> DataFrame:
    """Return the role, state, partner and safety level of every mirrored database."""
    mirrored_databases = databases.filter(F.col("mirroring.mirroring_id").isNotNull())
    return mirrored_databases.select(
        "server", "database_id", "database_name", "mirroring.*"
    ).drop("mirroring_id")


def replication_clusters(servers: DataFrame, databases: DataFrame) -> DataFrame:
    """Group servers connected by any type of replication into clusters, which are patched and failed over together."""
    mirror_partner = F.when(
        F.col("mirroring.mirroring_id").isNotNull(), F.col("mirroring.partner_instance")
    )
    edges = servers.select(
        F.col("server").alias("node"),
        F.explode_outer("replicas.replica_server").alias("other"),
    ).union(
        databases.select(
            "server", F.explode(F.array("ls_monitor.primary_server", mirror_partner))
        )
    )
    referenced_servers = edges.select(
        F.explode(F.array("node", "other")).alias("server"),
        F.lit(False).alias("is_listed"),
    ).dropna()
    all_servers = (
        referenced_servers.union(servers.select("server", F.lit(True)))
        .groupBy("server")
        .agg(F.bool_or("is_listed").alias("is_listed"))
    )

    components = connected_components(edges).toDF("server", "cluster_name")
    cluster_sizes = components.groupBy("cluster_name").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    server_clusters = all_servers.join(components, "server", "left").withColumn(
        "cluster_name", F.coalesce("cluster_name", "server")
    )
    return (
        join_summary(server_clusters, cluster_sizes, ["cluster_name"])
        .fillna(1, ["cluster_size"])
        .select("server", "cluster_name", "cluster_size", "is_listed")
    )
