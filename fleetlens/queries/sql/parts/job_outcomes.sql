-- Outcomes of existing jobs as the run archive shows them.
SELECT row_id, server, hex(job_id) AS job_id, job_name,
       CASE run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry'
                       WHEN 3 THEN 'Canceled' WHEN 4 THEN 'In Progress' END AS run_status,
       started_at AS run_at, run_duration, duration_s
FROM ${parts/job_rows} JOIN agent_jobs USING (server, job_id)
WHERE step_no = 0 AND NOT is_deleted
