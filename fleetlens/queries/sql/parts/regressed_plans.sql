-- The plan regressions without their parameters, which take an XML parser.
WITH executions AS (
    SELECT * FROM ${parts/sessions} WHERE NOT is_collector AND query_hash IS NOT NULL AND start_time IS NOT NULL
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server, session_id, start_time, query_hash)
), plans AS (
    SELECT server, hex(sql_handle) AS sql_handle, hex(query_hash) AS query_hash, hex(plan_handle) AS plan,
           count(*) AS runs, sum(cpu_ms) AS total, max({'at': start_time, 'session': session_id}) AS latest
    FROM executions WHERE sql_handle NOT NULL AND plan_handle NOT NULL AND cpu_ms NOT NULL GROUP BY ALL
), newest AS (
    FROM plans QUALIFY latest = max(latest) OVER (PARTITION BY server, sql_handle, query_hash)
)
SELECT server, sql_handle, query_hash, c.latest.at AS last_started_at,
       c.plan AS current_plan, c.runs AS current_executions, c.total / c.runs AS current_cpu_ms,
       b.plan AS best_plan, b.runs AS best_executions, b.total / b.runs AS best_cpu_ms,
       'DBCC FREEPROCCACHE (0x' || c.plan || ');' AS eviction_hint
FROM newest c JOIN plans b USING (server, sql_handle, query_hash) WHERE b.plan <> c.plan
QUALIFY row_number() OVER (PARTITION BY server, sql_handle, query_hash ORDER BY best_cpu_ms, b.plan) = 1
    AND c.total * b.runs > 2 * b.total * c.runs
