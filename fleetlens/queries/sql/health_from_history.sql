WITH runs AS (
    SELECT TIMESTAMP '2025-03-10 08:00' - to_days(back::INT) AS report_at FROM range(3) r(back)
), kept AS (
    SELECT waits.* REPLACE ({'report_at': report_at, 'name': server} AS server)
    FROM ${wait_stats_collection} waits SEMI JOIN fleet_servers USING (server)
    JOIN runs ON captured_at BETWEEN report_at - INTERVAL 24 HOUR AND report_at
), recent AS (
    SELECT * FROM ${parts/polls}
    JOIN runs ON captured_at BETWEEN report_at - INTERVAL 24 HOUR AND report_at AND received_at <= report_at
)
SELECT key.report_at, key.name AS server, 'hourly_wait_health' AS section_name, * EXCLUDE (key)
FROM ${parts/graded_hours} hours(key)
UNION ALL BY NAME
SELECT report_at, server, 'ple_summary' AS section_name, count(ple) AS samples, min(ple) AS min_ple,
       max(ple) AS max_ple, trunc(avg(ple))::BIGINT AS avg_ple, sum((ple < 300)::INT)::BIGINT AS low_samples
FROM fleet_servers CROSS JOIN runs LEFT JOIN recent USING (server, report_at) GROUP BY report_at, server
