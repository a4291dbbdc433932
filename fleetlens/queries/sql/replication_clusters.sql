WITH RECURSIVE links(a, b) AS (
    SELECT server, unnest(replicas).replica_server FROM fleet_servers
    UNION SELECT server, ls_monitor.primary_server FROM server_databases
    UNION SELECT server, mirroring.partner_instance FROM server_databases WHERE mirroring.mirroring_id IS NOT NULL
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach(server, other) AS (
    SELECT a, a FROM (SELECT a FROM both_ways WHERE a IS NOT NULL UNION SELECT server FROM fleet_servers)
    UNION
    SELECT server, b FROM reach JOIN both_ways ON a = other WHERE b IS NOT NULL
)
SELECT server, min(other) AS cluster_name, count(*) AS cluster_size,
       server IN (SELECT server FROM fleet_servers) AS is_listed
FROM reach GROUP BY server
