SELECT server, op_type AS command_type, if(count(row_id) > 0, 'DONE', 'NOT DONE') AS status, count(row_id) AS commands,
       min(started_at) AS first_started_at, max(ended_at) AS last_ended_at
FROM (SELECT server, unnest(['ALTER_INDEX', 'UPDATE_STATISTICS']) AS op_type FROM fleet_servers)
LEFT JOIN (
    SELECT * FROM admin_log
    WHERE kind = 'command' AND started_at BETWEEN TIMESTAMP '2025-03-09 08:00' AND TIMESTAMP '2025-03-10 08:00'
) USING (server, op_type)
GROUP BY server, op_type
