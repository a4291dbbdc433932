-- The distinct things that files report about their volumes.
SELECT DISTINCT server, captured_at, is_latest, mount_point, total_bytes, available_bytes,
       ((available_bytes::HUGEINT * 100000 // total_bytes)::BIGINT * 0.001)::DECIMAL(18, 2) AS free_pct
FROM ${parts/files} WHERE mount_point IS NOT NULL AND available_bytes IS NOT NULL AND total_bytes > 0
