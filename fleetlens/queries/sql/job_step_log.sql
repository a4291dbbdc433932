SELECT row_id, server, job_name, step_name, started_at,
       CASE run_status WHEN 0 THEN 'FAILED' WHEN 1 THEN 'SUCCEEDED' WHEN 2 THEN 'RETRY'
                       WHEN 3 THEN 'CANCELLED' WHEN 4 THEN 'IN PROGRESS' END AS run_status, message
FROM ${parts/job_steps} WHERE started_at BETWEEN TIMESTAMP '2025-03-10 07:00' AND TIMESTAMP '2025-03-10 08:00'
