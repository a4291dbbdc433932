WITH taken AS (
    SELECT * FROM ${parts/job_outcomes}
    JOIN (VALUES (TIMESTAMP '2025-03-09 08:00'), (TIMESTAMP '2025-03-10 08:00')) runs(archived_at)
        ON run_at <= archived_at
    QUALIFY row_number() OVER (PARTITION BY archived_at, server, job_id ORDER BY run_at DESC, row_id DESC) = 1
)
SELECT * FROM taken QUALIFY archived_at = min(archived_at) OVER (PARTITION BY row_id)
