SELECT server, captured_at, session_id,
       CASE WHEN captured_at <= TIMESTAMP '2025-03-08 08:00' THEN TIMESTAMP '2025-03-08 08:00'
            WHEN captured_at <= TIMESTAMP '2025-03-10 08:00' THEN TIMESTAMP '2025-03-10 08:00'
            ELSE TIMESTAMP '2025-03-10 20:00' END AS logged_at,
       count(*) OVER request AS captures, database_name, start_time, shown.status, elapsed, blocker_id,
       coalesce(cpu_ms, session_cpu_ms) AS cpu_ms, left(query_text, 1000) AS query_snippet,
       coalesce(logical_reads, session_logical_reads) / 128 AS logical_reads_mb,
       coalesce(physical_reads, session_physical_reads) / 128 AS physical_reads_mb,
       coalesce(page_writes, session_page_writes) / 128 AS page_writes_mb,
       session_logical_reads / 128 AS session_logical_reads_mb,
       session_physical_reads / 128 AS session_physical_reads_mb,
       session_page_writes / 128 AS session_page_writes_mb
FROM ${session_snapshot} shown JOIN ${parts/sessions} USING (server, captured_at, session_id)
WHERE captured_at BETWEEN TIMESTAMP '2025-03-07' AND TIMESTAMP '2025-03-10 20:00'
WINDOW request AS (PARTITION BY server, session_id, database_name, memory_grant.request_time, start_time, sql_handle)
QUALIFY captured_at = max(captured_at) OVER request
