WITH requests AS (
    SELECT * FROM ${parts/sessions} WHERE captured_at <= TIMESTAMP '2025-03-10 08:00'
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server)
)
SELECT server, session_id, start_time, request_status, command, database_name,
       try_cast(round(percent_complete, 2) AS DECIMAL(18, 2)) AS percent_complete,
       captured_at + to_milliseconds(remaining_ms) AS finish_at,
       (elapsed_ms // 60 * 0.001)::DECIMAL(18, 2) AS elapsed_min,
       (remaining_ms // 60 * 0.001)::DECIMAL(18, 2) AS remaining_min,
       (remaining_ms // 3600 * 0.001)::DECIMAL(18, 2) AS remaining_hours, coalesce(statement_text, '') AS statement_text
FROM ${parts/statements} LEFT JOIN server_databases USING (server, database_id)
WHERE command ILIKE '%BACKUP%'
