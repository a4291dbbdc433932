WITH known AS (
    SELECT server, captured_at, sem.semaphore_id, sem.pool_id, first(sem ORDER BY session_id) AS sem
    FROM (SELECT server, captured_at, session_id, unnest(semaphores) AS sem FROM session_captures) GROUP BY 1, 2, 3, 4
), grants AS (
    SELECT server, captured_at, session_id, unnest(memory_grant) FROM ${parts/sessions} WHERE memory_grant IS NOT NULL
)
SELECT server, captured_at, session_id, query_cost, dop, requested_kb, granted_kb, used_kb,
       if(grant_time IS NULL, 'N/A',
          if(granted_kb < requested_kb, 'Query Granted Less Than Query Requested', 'Memory Request Granted'))
              AS grant_state,
       coalesce(regexp_replace(strftime(grant_time, '%b %d %Y %I:%M%p'), ' 0', '  ', 'g'), 'Memory Not Granted')
           AS grant_time,
       coalesce(wait_order::VARCHAR, 'N/A') AS wait_order, coalesce(wait_ms::VARCHAR, 'N/A') AS wait_ms,
       coalesce(['No', 'Yes'][is_next_candidate::INT + 1], 'N/A') AS next_candidate, sem.available_kb, sem.waiters,
       coalesce(sem.max_target_kb::VARCHAR, 'Small Query Resource Semaphore') AS max_target_kb,
       coalesce(sem.forced_grants::VARCHAR, 'Small Query Resource Semaphore') AS forced_grants
FROM grants LEFT JOIN known USING (server, captured_at, semaphore_id, pool_id)
