WITH executions AS (
    SELECT * FROM ${parts/sessions} WHERE NOT is_collector AND query_hash IS NOT NULL AND start_time IS NOT NULL
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server, session_id, start_time, query_hash)
), totals AS (
    SELECT server, hex(query_hash) AS query_hash, count(*) AS executions, coalesce(sum(cpu_ms), 0)::BIGINT AS cpu_ms,
           coalesce(sum(logical_reads), 0)::BIGINT AS logical_reads, max(abs(elapsed_ms)) AS max_elapsed_ms,
           count(DISTINCT plan_handle) AS plans
    FROM executions GROUP BY 1, 2
)
SELECT server, row_number() OVER (PARTITION BY server ORDER BY cpu_ms DESC, query_hash)::INT AS cpu_rank,
       * EXCLUDE (server),
       count(*) OVER (PARTITION BY query_hash) AS fleet_servers_seen
FROM totals QUALIFY cpu_rank <= 10
