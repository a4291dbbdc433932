WITH requests AS (
    SELECT s.* REPLACE (coalesce(s.sql_handle, unhex(pair.sql_handle)) AS sql_handle), pair,
           coalesce(own.database_name, held.database_name) AS database_name
    FROM ${parts/sessions} s
    ANTI JOIN ${read_intent_databases} USING (server, database_id)
    LEFT JOIN ${parts/session_pairs} USING (server, captured_at, session_id)
    LEFT JOIN server_databases own ON own.server = s.server AND own.database_id = s.database_id
    LEFT JOIN server_databases held ON held.server = s.server AND held.database_id = pair.database_id
    WHERE NOT is_collector AND host_name IS NOT NULL
)
SELECT server, captured_at, session_id,
       printf('%02d:', shown_ms // 86400000) || strftime(epoch_ms(shown_ms), '%H:%M:%S:%g') AS elapsed,
       CASE WHEN blocking_session_id IS NULL THEN NULL WHEN pair.session_id = session_id THEN blocked_by
            ELSE nullif(blocking_session_id, 0) END AS blocker_id,
       database_name, statement_text AS query_text,
       coalesce(open_transactions, pair.open_transactions) AS open_transactions,
       status, wait_resource, host_name, login_name
FROM ${parts/statements} WHERE database_name IS NOT NULL
