SELECT server, captured_at, session_id,
       row_number() OVER (capture ORDER BY shown_ms DESC NULLS LAST, session_id)::INT AS default_rank,
       row_number() OVER (capture ORDER BY coalesce(cpu_ms, session_cpu_ms) DESC NULLS LAST, session_id)::INT
           AS cpu_rank,
       row_number() OVER (capture ORDER BY memory_grant.granted_kb DESC NULLS LAST, session_id)::INT AS grant_rank,
       row_number() OVER (capture ORDER BY lower(login_name) NULLS FIRST, session_id)::INT AS login_rank
FROM ${parts/sessions} WHERE NOT is_collector AND host_name IS NOT NULL
WINDOW capture AS (PARTITION BY server, captured_at)
