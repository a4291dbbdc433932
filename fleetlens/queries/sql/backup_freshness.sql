WITH latest AS (
    SELECT server, database_id, database_name,
           arg_max(b, (ended_at, row_id)) FILTER (op_type = 'D') AS d,
           arg_max(b, (ended_at, row_id)) FILTER (op_type = 'I') AS i,
           arg_max(b, (ended_at, row_id)) FILTER (op_type = 'L') AS l
    FROM ${parts/database_backups} b GROUP BY ALL
)
SELECT server, database_id, database_name,
       d.ended_at AS full_at, (d.compressed_bytes * 1000 // 1073741824 * 0.001)::DECIMAL(18, 2) AS full_gb,
       i.ended_at AS diff_at, (i.compressed_bytes * 1000 // 1073741824 * 0.001)::DECIMAL(18, 2) AS diff_gb,
       l.ended_at AS log_at, (l.compressed_bytes * 1000 // 1048576 * 0.001)::DECIMAL(18, 2) AS log_mb,
       coalesce(date_diff('day', full_at, TIMESTAMP '2025-03-10 08:00') > 7, true) AS full_stale,
       coalesce(date_diff('day', diff_at, TIMESTAMP '2025-03-10 08:00') > 2, true) AS diff_stale,
       coalesce(date_diff('hour', log_at, TIMESTAMP '2025-03-10 08:00') > 2, true) AS log_stale
FROM latest
