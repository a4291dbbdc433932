"""Analyze long-running queries and head blockers from the slow query log, which samples each one repeatedly."""

from __future__ import annotations

from datetime import datetime, timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.logic import is_true
from fleetlens.functions.numbers import integer_divide
from fleetlens.functions.text import normalize_name
from fleetlens.functions.times import clock_seconds, time_bucket_index
from fleetlens.operators.hosts import poll_metrics
from fleetlens.operators.keyed import first_per_key, fill_missing_servers
from fleetlens.operators.ordered import WindowColumns, detect_skewed_groups, running
from fleetlens.operators.windows import filter_lookback_window

# Lower bound of each duration bucket, in seconds.
DURATION_BUCKETS = {
    "under_5_min": 0,
    "from_5_to_10_min": 300,
    "from_10_to_25_min": 600,
    "from_25_min": 1500,
}

# Keywords that identify a blocker as planned maintenance. CREATE followed anywhere by INDEX also counts.
MAINTENANCE_KEYWORDS = (
    "ALTER INDEX",
    "DBCC",
    "BACKUP",
    "CHECKDB",
    "UPDATE STATISTICS",
    "sp_updatestats",
    "IndexOptimize",
    "Maintenance",
)

# A literal containing escaped (doubled) quotes is matched as a sequence of adjacent simple literals.
STRING_LITERAL_PATTERN = r"(?:'[^']*+')++"
NUMBER_LITERAL_PATTERN = r"\d(?<!\w\d)\d*(?:\.\d+)?"

BLOCKER_KEYS = ["server", "session_id"]
EPISODE_GAP = timedelta(minutes=10)


def filter_long_queries(slow_queries: DataFrame) -> DataFrame:
    return slow_queries.filter(F.col("kind") == "long")


def filter_blockers(slow_queries: DataFrame) -> DataFrame:
    return slow_queries.filter(F.col("kind") == "blocker")


def long_query_histogram(
    slow_queries: DataFrame,
    servers: DataFrame,
    as_of: datetime,
    lookback_hours: float = 24,
) -> DataFrame:
    """Count distinct long queries per server, bucketed by the duration in their first sample.

    Queries with an unparseable duration count toward the total only. SQL text is hashed to reduce shuffle size.
    """
    samples = filter_lookback_window(
        filter_long_queries(slow_queries), "logged_at", as_of, lookback_hours
    ).select(
        "server",
        normalize_name(F.col("database_name")).alias("database"),
        F.unhex(F.sha2(normalize_name(F.col("sql_text")), 256)).alias("text"),
        "logged_at",
        "row_id",
        clock_seconds(F.col("elapsed")).alias("seconds"),
    )
    bucket = F.coalesce(
        *(
            F.when(F.col("seconds") >= lower_bound, name)
            for name, lower_bound in reversed(DURATION_BUCKETS.items())
        )
    )
    counts = (
        first_per_key(samples, ["server", "database", "text"], ["logged_at", "row_id"])
        .groupBy("server")
        .agg(
            *(F.count_if(bucket == name).alias(name) for name in DURATION_BUCKETS),
            F.count("*").alias("total_queries"),
        )
    )
    return fill_missing_servers(
        servers, counts, zero=[*DURATION_BUCKETS, "total_queries"]
    )


def _is_maintenance(sql_text: Column) -> Column:
    lowercase_sql = F.lower(sql_text)
    has_keyword = F.greatest(
        *(lowercase_sql.contains(keyword.lower()) for keyword in MAINTENANCE_KEYWORDS)
    )
    return has_keyword | lowercase_sql.rlike(r"(?s)^(?>.*?create).*index")


def head_blockers(
    slow_queries: DataFrame,
    as_of: datetime,
    lookback_hours: float = 24,
    snippet_length: int = 500,
) -> DataFrame:
    """Return each blocker's latest non-maintenance sample, with a status based on duration and blocked count."""
    samples = filter_lookback_window(
        filter_blockers(slow_queries), "logged_at", as_of, lookback_hours
    )
    samples = samples.filter(~_is_maintenance(F.col("sql_text")))
    samples_with_snippet = samples.withColumn(
        "query_text", F.substring("sql_text", 1, snippet_length)
    )
    minutes = F.col("blocked_minutes")
    blocked_count = F.col("blocked_count")
    status = F.when((minutes >= 10) | (blocked_count >= 5), "ACTION REQUIRED").when(
        (minutes >= 5) | (blocked_count >= 2), "WATCH"
    )
    return (
        first_per_key(
            samples_with_snippet, BLOCKER_KEYS, [F.desc("logged_at"), F.desc("row_id")]
        )
        .withColumn(
            "blocked_minutes", integer_divide(clock_seconds(F.col("elapsed")), 60)
        )
        .select(
            *BLOCKER_KEYS,
            "logged_at",
            "query_text",
            blocked_count,
            "elapsed",
            minutes,
            status.otherwise("OK").alias("status"),
        )
    )


def normalize_query(sql_text: Column) -> Column:
    """Replace literals with `?`, collapse whitespace and lowercase ASCII letters."""
    # `translate` is slow, so use it only for non-ASCII text.
    is_ascii = F.octet_length(sql_text) == F.length(sql_text)
    lowercase_sql = F.when(is_ascii, F.lower(sql_text)).otherwise(
        F.translate(sql_text, ascii_uppercase, ascii_lowercase)
    )
    masked_sql = F.regexp_replace(
        F.regexp_replace(lowercase_sql, STRING_LITERAL_PATTERN, "?"),
        NUMBER_LITERAL_PATTERN,
        "?",
    )
    return F.trim(F.regexp_replace(masked_sql, r"[ \t\r\n]+", " "))


def summarize_slow_query_patterns(slow_queries: DataFrame) -> DataFrame:
    """Aggregate long queries by normalized SQL text to identify fleet-wide tuning candidates."""
    execution_stats = (
        filter_long_queries(slow_queries)
        .dropna(subset="sql_text")
        .groupBy(
            normalize_query(F.col("sql_text")).alias("shape"),
            "server",
            "session_id",
            "start_time",
        )
        .agg(
            F.count("*").alias("sightings"),
            F.max(clock_seconds(F.col("elapsed"))).alias("elapsed_s"),
        )
    )
    return execution_stats.groupBy("shape").agg(
        F.sum("sightings").alias("sightings"),
        F.count_distinct("server").alias("servers"),
        F.count("*").alias("executions"),
        F.max("elapsed_s").alias("max_elapsed_s"),
    )


def blocking_host_context(
    slow_queries: DataFrame, polls: DataFrame, max_age: timedelta = timedelta(hours=1)
) -> DataFrame:
    """As-of join each blocker sample to the CPU and PLE of its server's latest poll, if no older than `max_age`.

    Samples and polls are unioned into one timeline per server to avoid a range join.
    """
    host_metrics = (
        poll_metrics(polls)
        .dropna(subset="total_cpu")
        .select(
            "server",
            F.col("captured_at").alias("logged_at"),
            F.struct("captured_at", "total_cpu", "ple").alias("poll"),
        )
    )
    samples = filter_blockers(slow_queries).select(
        "row_id", "server", "logged_at", "blocked_count"
    )
    timeline = samples.unionByName(host_metrics, allowMissingColumns=True)
    last_poll_window = WindowColumns(
        ["logged_at", F.asc_nulls_first("row_id")], latest={"last_poll": F.col("poll")}
    )
    timeline = running(
        timeline,
        detect_skewed_groups(timeline, ["server"]),
        last_poll_window,
        drop_copies=True,
    )
    recent_poll = F.when(
        F.col("logged_at") - F.col("last_poll.captured_at") <= F.lit(max_age),
        F.col("last_poll"),
    )
    return timeline.dropna(subset="row_id").select(
        *samples.columns,
        recent_poll["captured_at"].alias("polled_at"),
        recent_poll["total_cpu"].alias("total_cpu"),
        recent_poll["ple"].alias("ple"),
    )


def blocking_episodes(
    slow_queries: DataFrame, gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Sessionize each blocker's samples into episodes in which consecutive samples are less than `gap` apart."""
    logged_at = F.col("logged_at")
    # Samples in one `gap`-wide bucket always share an episode, so pre-aggregate to one row per session and bucket.
    time_buckets = (
        filter_blockers(slow_queries)
        .filter(logged_at.isNotNull())
        .groupBy(*BLOCKER_KEYS, time_bucket_index(logged_at, gap))
        .agg(
            F.min(logged_at).alias("first_at"),
            F.max(logged_at).alias("last_at"),
            F.count("*").alias("sightings"),
            F.max("blocked_count").alias("max_blocked"),
            F.max(clock_seconds(F.col("elapsed"))).alias("max_elapsed_s"),
        )
    )
    return merge_episodes(time_buckets, gap)


def merge_episodes(episodes: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Merge a session's episodes that overlap or are less than `gap` apart."""
    window = Window.partitionBy(*BLOCKER_KEYS).orderBy("first_at", "last_at")
    merge_cutoff = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    return (
        episodes.withColumn(
            "opens", (~is_true(F.col("first_at") < merge_cutoff)).cast("int")
        )
        .withColumn("episode", F.sum("opens").over(window))
        .groupBy(*BLOCKER_KEYS, "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("sightings").alias("sightings"),
            F.max("max_blocked").alias("max_blocked"),
            F.max("max_elapsed_s").alias("max_elapsed_s"),
        )
        .drop("episode")
    )
