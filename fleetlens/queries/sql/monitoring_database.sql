WITH runs AS (
    SELECT TIMESTAMP '2025-03-10 08:00' - to_days(back::INT) AS collected_at FROM range(3) r(back)
), kept_sessions AS (
    SELECT collected_at, server, captured_at, captured_at = max(captured_at) OVER request AS is_last
    FROM ${session_snapshot} JOIN ${parts/sessions} USING (server, captured_at, session_id)
    JOIN runs ON captured_at BETWEEN collected_at::DATE - INTERVAL 3 DAY AND collected_at
    WINDOW request AS (
        PARTITION BY collected_at, server, session_id, database_name, memory_grant.request_time, start_time, sql_handle
    )
), taken AS (
    SELECT row_id, server, run_at, collected_at AS archived_at
    FROM ${parts/job_outcomes} JOIN runs ON run_at <= collected_at
    QUALIFY row_number() OVER (PARTITION BY collected_at, server, job_id ORDER BY run_at DESC, row_id DESC) = 1
), visible(collected_at, object_name, server, moment) AS (
    SELECT collected_at, 'ple_history', server, captured_at
    FROM ${parts/polls} JOIN runs ON received_at <= collected_at WHERE lists_ple
    UNION ALL
    SELECT collected_at, 'wait_history', server, captured_at
    FROM ${wait_stats_collection} JOIN runs ON captured_at <= collected_at
    UNION ALL SELECT collected_at, 'session_history', server, captured_at FROM kept_sessions
    UNION ALL SELECT collected_at, 'request_review', server, captured_at FROM kept_sessions WHERE is_last
    UNION ALL
    SELECT collected_at, 'job_runs', server, run_at FROM taken JOIN runs ON archived_at <= collected_at
    GROUP BY collected_at, server, run_at, row_id
)
SELECT collected_at, object_name, server, moment::DATE AS row_date, count(*) AS row_count,
       CASE WHEN object_name <> 'request_review' THEN count(*) END AS stored_rows,
       min(moment) AS first_at, max(moment) AS last_at
FROM visible GROUP BY 1, 2, 3, 4
