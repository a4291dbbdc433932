WITH counters AS (
    SELECT server, captured_at, session_id, start_time, database_id, login_name,
           coalesce(job_name, program_name) AS application,
           unnest(['cpu_ms', 'logical_reads', 'physical_reads', 'page_writes']) AS counter,
           unnest([cpu_ms, logical_reads, physical_reads, page_writes]) AS reading
    FROM ${parts/sessions} JOIN ${job_program_names} USING (server, captured_at, session_id)
    WHERE NOT is_collector AND start_time IS NOT NULL
), used AS (
    SELECT *, lag(reading IGNORE NULLS) OVER request AS previous,
           coalesce(if(reading >= previous, reading - previous, reading), 0) AS amount
    FROM counters WINDOW request AS (PARTITION BY server, session_id, start_time, counter ORDER BY captured_at)
), sums AS (
    SELECT server, date_trunc('hour', captured_at) AS hour_start, database_id, login_name, application,
           coalesce(database_name, 'N/A') AS database_name, count(DISTINCT (session_id, start_time)) AS requests,
           (sum(amount) FILTER (counter = 'cpu_ms'))::BIGINT AS cpu_ms,
           (sum(amount) FILTER (counter = 'logical_reads'))::BIGINT AS logical_reads,
           (sum(amount) FILTER (counter = 'physical_reads'))::BIGINT AS physical_reads,
           (sum(amount) FILTER (counter = 'page_writes'))::BIGINT AS page_writes
    FROM used LEFT JOIN server_databases USING (server, database_id) GROUP BY ALL
)
SELECT *, CASE WHEN sum(cpu_ms) OVER hour > 0 THEN 100 * cpu_ms::DOUBLE / sum(cpu_ms) OVER hour END AS cpu_pct
FROM sums WINDOW hour AS (PARTITION BY server, hour_start)
