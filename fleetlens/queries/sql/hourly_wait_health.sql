WITH kept AS (
    SELECT * FROM ${wait_stats_collection}
    WHERE captured_at BETWEEN TIMESTAMP '2025-03-09 08:00' AND TIMESTAMP '2025-03-10 08:00'
)
SELECT * FROM ${parts/graded_hours}
