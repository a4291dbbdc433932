SELECT row_id, server, captured_at, task_id, coalesce(op_type, '') AS task_type,
       coalesce(database_name, '') AS database_name,
       percent_complete, duration_mins, coalesce(lifecycle, '') AS lifecycle, last_updated
FROM admin_log WHERE kind = 'task' AND captured_at <= TIMESTAMP '2025-03-10 08:00'
QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server)
