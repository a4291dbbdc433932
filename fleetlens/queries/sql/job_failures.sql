SELECT server, job_name,
       row_number() OVER (PARTITION BY server ORDER BY count(*) DESC, max(started_at) DESC, job_name)::INT AS line_no,
       count(*) AS failures, min(started_at) AS first_failed_at, max(started_at) AS last_failed_at,
       last(step_name ORDER BY started_at, row_id) AS last_failed_step, max(job_owner) AS job_owner,
       max(category) AS category,
       if(bool_or(is_enabled), 'Enabled', 'Disabled') AS job_status
FROM ${parts/job_steps}
WHERE run_status = 0 AND started_at BETWEEN TIMESTAMP '2025-03-09 08:00' AND TIMESTAMP '2025-03-10 08:00'
GROUP BY server, job_name
