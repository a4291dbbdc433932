SELECT row_id, server, job_id, job_name, run_at AS started_at, duration_s,
       quantile_disc(duration_s, 0.5) OVER earlier AS baseline_s, count(*) OVER earlier::INT AS baseline_runs
FROM ${parts/job_outcomes} WHERE run_status = 'Succeeded' AND duration_s IS NOT NULL
WINDOW earlier AS (PARTITION BY server, job_id ORDER BY run_at, row_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_runs >= 3 AND duration_s >= 60 AND duration_s > 2 * baseline_s
