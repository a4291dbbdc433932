SELECT w.server, w.captured_at, w.session_id, b.session_id AS blocker_id, b.process_database_id AS database_id,
       b.last_batch,
       b.process_open_transactions AS open_transactions, hex(b.process_sql_handle) AS sql_handle,
       rtrim(w.last_wait_type, ' ') AS wait_type, w.wait_ms, w.session_cpu_ms AS cpu_ms, w.physical_io, w.memory_usage
FROM ${parts/sessions} w JOIN ${parts/sessions} b
    ON w.server = b.server AND w.captured_at = b.captured_at AND w.blocked_by = b.session_id
