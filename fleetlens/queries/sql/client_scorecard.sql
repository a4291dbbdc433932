WITH facts(server, moment, fact) AS (
    SELECT server, captured_at, if(status = 'UP', 'up', 'down') FROM ${parts/polls}
    UNION ALL SELECT server, started_at, 'failed' FROM ${parts/job_rows} WHERE step_no = 0 AND run_status = 0
    UNION ALL SELECT server, logged_at, kind FROM slow_queries WHERE kind = 'blocker'
), recent AS (
    SELECT * FROM facts WHERE moment BETWEEN TIMESTAMP '2025-03-09 08:00' AND TIMESTAMP '2025-03-10 08:00'
)
SELECT CASE grouping(client, server) WHEN 0 THEN 'server' WHEN 1 THEN 'client' ELSE 'fleet' END AS scope, client,
       server,
       count(DISTINCT server) AS servers,
       servers - count(DISTINCT server) FILTER (fact IN ('up', 'down')) AS silent_servers,
       count(*) FILTER (fact IN ('up', 'down')) AS polls, count(*) FILTER (fact = 'down') AS down_polls,
       (((polls - down_polls) * 20000 + polls) // nullif(2 * polls, 0) * 0.01)::DECIMAL(18, 2) AS availability_pct,
       count(*) FILTER (fact = 'failed') AS failed_runs, count(*) FILTER (fact = 'blocker') AS blocker_sightings
FROM fleet_servers LEFT JOIN recent USING (server) GROUP BY ROLLUP (client, server)
