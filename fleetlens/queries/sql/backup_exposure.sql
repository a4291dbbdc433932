WITH gaps AS (
    SELECT *, date_sub('microsecond', ended_at, lead(ended_at, 1, TIMESTAMP '2025-03-10 08:00') OVER by_time) AS micros
    FROM (SELECT DISTINCT server, database_id, database_name, ended_at FROM ${parts/database_backups})
    WINDOW by_time AS (PARTITION BY server, database_id ORDER BY ended_at)
)
SELECT server, database_id, database_name, max(ended_at) AS last_backup_at,
       first(ended_at ORDER BY micros DESC, ended_at) AS worst_gap_start, max(micros) // 1000000 AS worst_gap_s,
       sum((micros > 7200000000)::INT)::BIGINT AS long_gaps
FROM gaps WHERE ended_at IS NULL OR ended_at + to_microseconds(micros) > TIMESTAMP '2025-03-09 08:00' GROUP BY ALL
