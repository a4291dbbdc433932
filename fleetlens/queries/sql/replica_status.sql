SELECT server, database_id, replica_id, database_name, g.name AS group_name, primary_replica AS primary_server,
       replica_server AS secondary_server, availability_mode, failover_mode, sync_state, sync_health, suspend_reason,
       send_queue_kb, send_rate, redo_queue_kb, redo_rate, lag_seconds
FROM (SELECT server, database_id, database_name, unnest(replica_states, recursive := true) FROM server_databases)
JOIN (SELECT server, unnest(replicas, recursive := true) FROM fleet_servers) USING (server, replica_id)
JOIN (SELECT server, unnest(ag_groups, recursive := true) FROM fleet_servers) g USING (server, group_id)
WHERE NOT is_primary
