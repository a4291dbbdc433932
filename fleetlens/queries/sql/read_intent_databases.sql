SELECT server, database_id, database_name, replica_id, group_id
FROM server_databases
JOIN (SELECT server, unnest(replicas, recursive := true) FROM fleet_servers) USING (server, replica_id)
WHERE replica_server = server AND secondary_connections = 'READ_ONLY'
  AND server NOT IN (SELECT server FROM (SELECT server, unnest(ag_groups) AS g FROM fleet_servers)
      WHERE g.primary_replica = server)
