WITH requests AS (
    SELECT *, count(*) OVER request AS captures FROM ${parts/sessions}
    WINDOW request AS (PARTITION BY server, session_id, database_id, memory_grant.request_time, start_time, sql_handle)
    QUALIFY captured_at = max(captured_at) OVER request
)
SELECT server, captured_at, session_id, captures, database_id, start_time, status, elapsed_ms, cpu_ms,
       left(statement_text, 1000) AS query_snippet,
       coalesce(logical_reads, session_logical_reads) / 128 AS logical_reads_mb,
       coalesce(physical_reads, session_physical_reads) / 128 AS physical_reads_mb,
       coalesce(page_writes, session_page_writes) / 128 AS page_writes_mb,
       session_logical_reads / 128 AS session_logical_reads_mb,
       session_physical_reads / 128 AS session_physical_reads_mb,
       session_page_writes / 128 AS session_page_writes_mb
FROM ${parts/statements}
