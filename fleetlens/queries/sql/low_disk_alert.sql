SELECT server, mount_point, total_bytes, available_bytes, captured_at,
       (total_bytes * 1000 // 1073741824 * 0.001)::DECIMAL(18, 2) AS total_gb,
       ((total_bytes - available_bytes) * 1000 // 1073741824 * 0.001)::DECIMAL(18, 2) AS used_gb,
       (available_bytes * 1000 // 1073741824 * 0.001)::DECIMAL(18, 2) AS free_gb,
       free_pct, 'Local Disk Space Alert: ' || server || ' (Mar 10, 2025)' AS subject
FROM ${parts/volume_readings} WHERE is_latest AND free_pct < 10
