WITH samples AS (
    SELECT *, hour(captured_at) AS hour_of_day FROM ${parts/polls} WHERE total_cpu IS NOT NULL
), training AS (
    SELECT *, avg(total_cpu) OVER same_hour AS expected_cpu, count(*) OVER same_hour AS n
    FROM samples WHERE captured_at < TIMESTAMP '2025-03-09 08:00' WINDOW same_hour AS (PARTITION BY server, hour_of_day)
), spreads AS (
    SELECT server, greatest(sqrt(avg((total_cpu - expected_cpu) ^ 2)), 1) AS spread FROM training GROUP BY server
)
SELECT server, captured_at, total_cpu, expected_cpu, spread, total_cpu - expected_cpu > 3 * spread AS is_anomaly
FROM samples
JOIN (SELECT DISTINCT server, hour_of_day, expected_cpu FROM training WHERE n >= 3) USING (server, hour_of_day)
JOIN spreads USING (server)
WHERE captured_at BETWEEN TIMESTAMP '2025-03-09 08:00' AND TIMESTAMP '2025-03-10 08:00'
