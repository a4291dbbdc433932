SELECT server, database_name, file_id, captured_at, file_name,
       CASE file_type WHEN 0 THEN 'ROWS' WHEN 1 THEN 'LOG' END AS file_type,
       lag(size_pages) OVER by_time // 128 AS before_mb, size_pages // 128 AS after_mb,
       before_mb - after_mb AS shrunk_mb,
       used_pages // 128 AS used_mb, ceil((lag(used_pages) OVER by_time // 128) / 5)::BIGINT AS target_free_mb
FROM ${parts/files} WHERE size_pages IS NOT NULL
WINDOW by_time AS (PARTITION BY server, database_name, file_id ORDER BY captured_at)
QUALIFY shrunk_mb > 0
