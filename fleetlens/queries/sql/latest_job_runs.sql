SELECT * FROM ${parts/job_outcomes} WHERE run_at <= TIMESTAMP '2025-03-10 08:00'
QUALIFY row_number() OVER (PARTITION BY server, job_id ORDER BY run_at DESC, row_id DESC) = 1
