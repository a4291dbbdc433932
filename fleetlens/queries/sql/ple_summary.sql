WITH recent AS (
    SELECT * FROM ${parts/polls} WHERE captured_at BETWEEN TIMESTAMP '2025-03-09 08:00' AND TIMESTAMP '2025-03-10 08:00'
)
SELECT server, count(ple) AS samples, min(ple) AS min_ple, max(ple) AS max_ple,
       trunc(avg(ple))::BIGINT AS avg_ple, sum((ple < 300)::INT)::BIGINT AS low_samples
FROM fleet_servers LEFT JOIN recent USING (server) GROUP BY server
