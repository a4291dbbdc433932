SELECT server, captured_at, session_id,
       CASE WHEN captured_at <= TIMESTAMP '2025-03-08 08:00' THEN TIMESTAMP '2025-03-08 08:00'
            WHEN captured_at <= TIMESTAMP '2025-03-09 08:00' THEN TIMESTAMP '2025-03-09 08:00'
            ELSE TIMESTAMP '2025-03-10 08:00' END AS logged_at,
       coalesce(database_name, 'N/A') AS database_name, status, login_name, start_time, cpu_ms,
       CASE WHEN logged_at > TIMESTAMP '2025-03-08 08:00' THEN left(input_buffer, 4000) END AS outer_command
FROM ${parts/sessions} ANTI JOIN ${read_intent_databases} USING (server, database_id) LEFT JOIN server_databases
    USING (server, database_id)
WHERE NOT is_collector AND host_name IS NOT NULL
  AND captured_at BETWEEN TIMESTAMP '2025-03-07' AND TIMESTAMP '2025-03-10 08:00'
