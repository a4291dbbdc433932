SELECT server, s.service_name, kind, s.status,
       if(kind = 'engine', s.last_startup, list_max(agent_starts)) AS started_at,
       (DATE '2025-03-10' - started_at::DATE)::INT AS uptime_days,
       coalesce(lower(s.status) = 'running', false) AS is_healthy
FROM (SELECT *, unnest(services) AS s FROM fleet_servers)
JOIN (VALUES ('engine', '%SQL Server (%'), ('agent', '%SQL Server Agent%')) kinds(kind, pattern)
    ON s.service_name ILIKE pattern
