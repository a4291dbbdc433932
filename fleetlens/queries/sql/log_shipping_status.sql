SELECT p.server AS primary_server, p.database_id AS primary_database_id, s.server AS secondary_server,
       s.database_id AS secondary_database_id, p.database_name, p.ls_primary.backup_share,
       p.ls_primary.last_backup_file,
       p.ls_primary.last_backup_at, s.ls_monitor.last_copied_at, s.ls_monitor.last_restored_file,
       s.ls_monitor.last_restored_at,
       s.ls_monitor.latency_minutes,
       CASE WHEN s.ls_monitor.last_restored_at IS NULL THEN 'Restore Not Happening'
            WHEN s.ls_monitor.latency_minutes > 60 THEN 'Restore Lagging (>60 mins)' ELSE 'Healthy' END AS status
FROM server_databases p JOIN server_databases s
  ON s.ls_monitor.primary_server = p.server AND lower(s.database_name) = lower(p.database_name)
WHERE p.ls_primary IS NOT NULL
