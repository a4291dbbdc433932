import random
from datetime import datetime, time
from statistics import median_low

from fleetlens.operators import jobs
from tests.fleet import JOB_B, NOW, ago, started, values


def test_latest_run_ignores_steps_invalid_start_times_and_other_jobs(fleet):
    history = fleet(
        "job_history",
        {"run_date": 20240105, "run_time": 5, "run_duration": 130, "run_status": 3},
        {"run_date": 20241345, "run_time": 0},
        started(NOW, step_no=1),
        started(NOW, job_id=JOB_B),
    )
    agent_jobs = fleet("agent_jobs", {}, {"job_id": JOB_B, "job_name": "Other"})
    latest_runs = jobs.get_latest_job_runs(history, agent_jobs, NOW, names=["NIGHTLY "])
    assert values(latest_runs, "run_at", "duration_s", "run_status") == [
        (datetime(2024, 1, 5, 0, 0, 5), 90, "Canceled")
    ]


def test_job_failures_group_by_job_name_and_report_last_failed_step(fleet):
    agent_jobs = fleet(
        "agent_jobs",
        {"steps": [{"step_no": 1, "step_name": "z"}], "is_enabled": False},
        {"job_id": JOB_B, "steps": [{"step_no": 1, "step_name": "a"}]},
    )
    first_failure = started(ago(hours=2), row_id=1, step_no=1, run_status=0)
    history = fleet(
        "job_history",
        first_failure,
        first_failure,
        started(ago(hours=1), job_id=JOB_B, step_no=1, run_status=0),
    )
    failures = jobs.job_failures(history, agent_jobs, NOW)
    assert values(failures, "failures", "last_failed_step", "job_status") == [
        (2, "a", "Enabled")
    ]


def test_unfinished_maintenance_counts_as_done(fleet):
    log = fleet(
        "admin_log",
        {"kind": "command", "op_type": "ALTER_INDEX", "started_at": ago(hours=24)},
    )
    status = jobs.maintenance_status(log, fleet("fleet_servers", {}), NOW)
    assert values(status, "command_type", "status", "last_ended_at") == [
        ("ALTER_INDEX", "DONE", None),
        ("UPDATE_STATISTICS", "NOT DONE", None),
    ]


def test_blackout_window_uses_local_time_and_inclusive_bounds(fleet):
    poll_times = [time(4, 29, 59), time(4, 30), time(5), time(5, 0, 0, 1), time(22, 45)]
    activity = [
        {"captured_at": datetime.combine(NOW, t), "started_at": ago(days=1)}
        for t in poll_times
    ]
    agent_jobs = fleet(
        "agent_jobs", {"job_name": "dba_archival ", "activity": activity}
    )
    servers = fleet("fleet_servers", {"utc_offset_min": 60})

    def get_violation_times(**options):
        return [
            ts.time()
            for ts in values(
                jobs.find_jobs_in_blackout(agent_jobs, servers, **options), "local_at"
            )
        ]

    assert get_violation_times() == [time(5, 30), time(6)]
    assert get_violation_times(window=(time(23), time(1))) == [time(23, 45)]


def test_duration_regressions_match_reference_across_block_boundaries(fleet):
    rng = random.Random(5)
    minutes = [rng.choice([0, 1, 1, 2, 3, 9]) for _ in range(2500)]
    history = fleet(
        "job_history",
        *(
            started(ago(minutes=3000 - i), run_duration=duration * 100)
            for i, duration in enumerate(minutes)
        )
    )
    baselines = {
        i: median_low(minutes[max(i - 10, 0) : i]) for i in range(3, len(minutes))
    }
    expected = [
        (i + 1, baseline * 60)
        for i, baseline in baselines.items()
        if minutes[i] > 2 * baseline
    ]
    assert (
        values(
            jobs.job_duration_regressions(history, fleet("agent_jobs", {})),
            "row_id",
            "baseline_s",
        )
        == expected
    )
