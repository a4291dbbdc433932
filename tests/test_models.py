from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens import Exports
from fleetlens.models import (
    forecasts,
    incident_causes,
    job_risk,
    log_templates,
    wait_profiles,
)
from fleetlens.operators import sketches
from fleetlens.queries.index import QUERIES
from fleetlens.queries.plain_sql import load_sql_statement
from tests.comparison import assert_matches_sql, connect
from tests.fleet import JOB_A, JOB_B, NOW, ago, create_df, started, values


def test_volume_forecast_estimates_days_to_full_from_linear_trend(fleet):
    rows = [
        {
            "captured_at": ago(days=age),
            "db_files": [
                {
                    "mount_point": name,
                    "total_bytes": 1 << 40,
                    "available_bytes": free_gb << 30,
                }
                for name, free_gb in [("filling", 10 + 2 * age), ("flat", 7)]
            ],
        }
        for age in (1, 2, 5)
    ]
    forecast = forecasts.volume_full_forecast(fleet("storage_snapshots", *rows), NOW)
    assert values(forecast, "gb_per_day", "days_to_full") == [
        pytest.approx((-2, 5)),
        (0, None),
    ]


def test_cpu_anomalies_require_baseline_for_hour_of_day(fleet):
    cpu_samples = [(48, 10), (72, 10), (96, 10), (24, 13), (0, 14), (1, 99)]
    polls = fleet(
        "host_polls",
        *(
            {"captured_at": ago(hours=age), "engine_cpu": cpu, "other_cpu": 0}
            for age, cpu in cpu_samples
        ),
    )
    assert values(
        forecasts.cpu_anomalies(polls, NOW), "total_cpu", "spread", "is_anomaly"
    ) == [
        (13, 1, False),
        (14, 1, True),
    ]


def compute_min_kmeans_cost(points, num_clusters, num_restarts=300):
    """Return the lowest k-means cost across repeated random initializations."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_restarts):
        centers = rng.choice(points, num_clusters, replace=False)
        for _ in range(15):
            labels = np.linalg.norm(points[:, None] - centers, axis=2).argmin(axis=1)
            centers = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(
            (np.linalg.norm(points[:, None] - centers, axis=2).min(axis=1) ** 2).sum()
        )
    return min(costs)


def test_clusters_are_converged_near_optimal_and_deterministic(
    spark, sample_folder, configure
):
    result = QUERIES["wait_profile_clusters"](spark, sample_folder)
    profiles = result.toPandas()
    points = profiles[wait_profiles.SHARE_COLUMNS].to_numpy()
    centers = profiles.groupby("cluster_no")[wait_profiles.SHARE_COLUMNS].mean()
    distances = np.linalg.norm(points[:, None] - centers.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(profiles)), profiles["cluster_no"]]

    assert list(centers.index) == list(range(6))
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 1.5 * compute_min_kmeans_cost(points, 6)
    configure("spark.sql.shuffle.partitions", 3)
    assert sorted(
        QUERIES["wait_profile_clusters"](spark, sample_folder).collect()
    ) == sorted(result.collect())


def test_profiles_are_shares_of_interval_wait_time(spark, sample_folder):
    profiles = wait_profiles.wait_profiles(Exports(spark, sample_folder)["wait_stats"])
    assert_matches_sql(
        profiles, load_sql_statement("parts/wait_profiles"), sample_folder
    )


@pytest.mark.parametrize("distinct", [2, 7])
def test_cluster_count_is_capped_by_distinct_profiles(spark, distinct):
    rows = [
        (f"s{n}", n % distinct / 10, 1 - n % distinct / 10, 0.0, 0.0, 0.0, 0.0)
        for n in range(20)
    ]
    schema = "server string, " + ", ".join(
        f"{name} double" for name in wait_profiles.SHARE_COLUMNS
    )
    assignments = set(
        values(
            wait_profiles.cluster_profiles(create_df(spark, schema, rows)),
            "cpu_share",
            "cluster_no",
        )
    )
    assert len(assignments) == distinct
    assert {cluster_no for _, cluster_no in assignments} == set(range(min(distinct, 6)))


def area_under_roc(score, failed):
    failures = failed.sum()
    successes = (~failed).sum()
    return (score.rank()[failed].sum() - failures * (failures + 1) / 2) / (
        failures * successes
    )


def test_risk_model_matches_or_beats_previous_outcome_baseline_on_holdout(
    spark, sample_folder
):
    predictions = QUERIES["job_failure_risk"](spark, sample_folder).toPandas()
    holdout = connect(sample_folder).sql(f"""
        SELECT row_id, run_status = 0 AS failed,
               lag(run_status = 0, 1, false) OVER (PARTITION BY server, job_id ORDER BY started_at, row_id) AS baseline
        FROM ({load_sql_statement("parts/job_rows")}) WHERE step_no = 0 AND run_status IN (0, 1)
        QUALIFY started_at >= TIMESTAMP '2025-03-07'
    """).df()
    runs = predictions.merge(holdout, on=["row_id", "failed"])

    assert len(runs) == len(predictions) == len(holdout)
    assert area_under_roc(runs["risk"], runs["failed"]) >= area_under_roc(
        runs["baseline"], runs["failed"]
    )
    assert runs["risk"].mean() == pytest.approx(runs["failed"].mean(), abs=0.05)


def test_no_feature_leakage_between_runs_with_same_start_time(fleet, output):
    history = fleet(
        "job_history", started(ago(days=1)), started(NOW, run_status=0), started(NOW)
    )
    runs = job_risk.build_run_features(history)
    assert len(set(values(runs.filter("row_id > 1"), *job_risk.FEATURES))) == 1
    assert all(
        0 < risk < 1
        for risk in values(
            job_risk.job_failure_risk(history, output, ago(days=9)), "risk"
        )
    )


def test_log_templates_mask_variable_tokens_and_classify_trends(fleet):
    names = ["Sales", "Ledger", "Fares", "Yard", "Field Notes"]
    messages = [
        (age, f"Copy of {name} took {age} s.") for name in names for age in (40, 10)
    ]
    messages += [(48, "Disk is slow."), *((age, "Disk is slow.") for age in range(12))]
    messages += [
        (30, "Disk is full."),
        (1, None),
        (1, " "),
        (3, r"Can't open D:\my data\x.mdf, user's id 7"),
    ]
    messages += [
        (2, "Dump for 'x y'" + "\r\n at 0x1F" * frames) for frames in (1, 3000)
    ]
    lines = fleet(
        "log_lines",
        *({"logged_at": ago(hours=age), "line_text": text} for age, text in messages),
    )
    assert values(
        log_templates.template_trends(lines, NOW),
        "template",
        "recent_entries",
        "status",
    ) == [
        ("Can't open D:<path>, user's id <n>", 1, "new"),
        ("Copy of <*> took <n> s.", 5, "steady"),
        ("Disk is full.", 0, "gone"),
        ("Disk is slow.", 12, "surging"),
        ("Dump for <text> at <id>", 2, "new"),
    ]


def test_templates_account_for_every_entry(spark, sample_folder):
    templates = QUERIES["error_log_templates"](spark, sample_folder).collect()
    entry_count, distinct_message_count = connect(sample_folder).sql(f"""
        SELECT count(*), count(DISTINCT line_text) FROM ({load_sql_statement("parts/error_entries")})
        WHERE trim(line_text) <> '' AND logged_at <= TIMESTAMP '2025-03-10 08:00'
    """).fetchall()[0]
    assert (
        sum(row.earlier_entries + row.recent_entries for row in templates)
        == entry_count
    )
    assert len(templates) < distinct_message_count / 20


def test_job_correlated_with_incidents_ranks_above_always_running_job(fleet):
    incident_ages = [3, 9, 15]
    polls = fleet(
        "host_polls",
        *(
            {"captured_at": ago(hours=age), "port_ok": age not in [*incident_ages, 30]}
            for age in range(1, 31)
        ),
    )
    history = fleet(
        "job_history",
        *(
            started(ago(hours=age) + timedelta(minutes=5), run_duration=2000)
            for age in incident_ages
        ),
        started(ago(hours=24), job_id=JOB_B, run_duration=240_000),
    )
    empty_sources = fleet("admin_log"), fleet("slow_queries"), fleet("log_lines")
    ranked = incident_causes.rank_causes(
        incident_causes.get_hourly_symptoms(fleet("wait_stats"), polls, NOW, 48),
        incident_causes.get_hourly_candidate_causes(
            polls, history, *empty_sources, NOW, 48
        ),
    )
    causes = [(rank, job.hex().upper()) for rank, job in [(1, JOB_A), (2, JOB_B)]]
    assert values(ranked, "hour_start", "cause_rank", "cause") == [
        (ago(hours=30), 1, None),
        *(
            (ago(hours=age), *cause)
            for age in reversed(incident_ages)
            for cause in causes
        ),
    ]


def test_approx_percentiles_are_within_rank_error_tolerance(spark, sample_folder):
    samples = connect(sample_folder).sql(f"""
        SELECT server, list(abs(elapsed_ms) ORDER BY abs(elapsed_ms)) FROM ({load_sql_statement("parts/sessions")})
        WHERE NOT is_collector AND elapsed_ms IS NOT NULL GROUP BY ROLLUP (server)
    """).fetchall()
    estimates = {
        row.server: row
        for row in QUERIES["approx_elapsed_percentiles"](spark, sample_folder).collect()
    }
    assert len(estimates) == len(samples)
    for server, sorted_values in samples:
        row, count = estimates[server], len(sorted_values)
        assert (row.scope, row.samples, row.max_ms) == (
            "server" if server else "fleet",
            count,
            sorted_values[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            ranks = [
                rank
                for rank, value in enumerate(sorted_values, start=1)
                if value == row[name]
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= count / 200 + 1
            )


def test_distinct_callers_are_close_to_exact_counts(spark, sample_folder):
    exact_counts = connect(sample_folder).sql("""
        SELECT client, captured_at::DATE AS day, count(DISTINCT (server, captured_at)),
               count(DISTINCT lower(host_name)), count(DISTINCT query_hash)
        FROM session_captures LEFT JOIN fleet_servers USING (server)
        WHERE NOT is_collector GROUP BY client, ROLLUP (day)
    """).fetchall()
    estimates = {
        row[1:3]: row
        for row in QUERIES["approx_distinct_callers"](spark, sample_folder).collect()
    }
    assert len(estimates) == len(exact_counts)
    for client, day, captures, *distinct_counts in exact_counts:
        row = estimates[client, day]
        assert (row.scope, row.captures) == ("day" if day else "all", captures)
        assert [row.hosts, row.statements] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_daily_sketches_of_many_hosts_merge_without_double_counting(spark, fleet):
    captures = spark.range(300_000).withColumns(
        {
            "server": F.lit("a"),
            "captured_at": F.expr(
                "timestamp_ntz'2025-03-01' + make_dt_interval(int(id % 3))"
            ),
            "is_collector": F.lit(False),
            "host_name": (F.col("id") % 100_000).cast("string"),
            "query_hash": F.lit(None).cast("binary"),
        }
    )
    overall = sketches.estimate_distinct_callers(
        sketches.daily_caller_sketches(captures, fleet("fleet_servers"))
    ).filter("scope = 'all'")
    assert values(overall, "captures", "hosts", "statements") == [
        (3, pytest.approx(100_000, rel=0.03), 0)
    ]
