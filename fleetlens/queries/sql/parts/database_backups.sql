-- Every user database with its usable backups, or once with nulls.
SELECT d.server, database_id, d.database_name, row_id, op_type, ended_at, compressed_bytes
FROM server_databases d LEFT JOIN (
    SELECT * FROM admin_log
    WHERE kind = 'backup' AND op_type IN ('D', 'I', 'L') AND media_set_id IS NOT NULL
      AND ended_at <= TIMESTAMP '2025-03-10 08:00'
) b ON d.server = b.server AND lower(d.database_name) = lower(b.database_name)
WHERE database_id > 4 AND lower(d.database_name) <> 'dbadb'
