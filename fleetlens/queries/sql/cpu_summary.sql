WITH recent AS (
    SELECT *, max(total_cpu) OVER (PARTITION BY server) AS peak FROM ${parts/polls}
    WHERE captured_at BETWEEN TIMESTAMP '2025-03-09 08:00' AND TIMESTAMP '2025-03-10 08:00'
)
SELECT server, count(total_cpu) AS samples, min(total_cpu) AS min_cpu, max(total_cpu) AS max_cpu,
       trunc(avg(total_cpu))::BIGINT AS avg_cpu, sum((total_cpu = peak)::INT)::BIGINT AS max_hits
FROM fleet_servers LEFT JOIN recent USING (server) GROUP BY server
