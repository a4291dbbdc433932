-- Fill and growth settings of the mounted files in each server's latest capture.
SELECT server, database_id, database_name, file_id, file_name,
       CASE file_type WHEN 0 THEN 'DATA' WHEN 1 THEN 'LOG' END AS file_type, physical_name,
       (size_pages * 1000 // 131072 * 0.001)::DECIMAL(18, 2) AS size_gb,
       ((size_pages - used_pages) * 1000 // 131072 * 0.001)::DECIMAL(18, 2) AS free_gb,
       (used_pages * 100000 // nullif(size_pages, 0) * 0.001)::DECIMAL(18, 2) AS pct_full,
       coalesce(pct_full > 80, false) AS is_flagged,
       (total_bytes * 1000 // 1073741824 * 0.001)::DECIMAL(18, 2) AS disk_total_gb,
       (available_bytes * 1000 // 1073741824 * 0.001)::DECIMAL(18, 2) AS disk_free_gb,
       CASE growth WHEN 0 THEN 'OFF' ELSE 'ON' END AS auto_growth,
       CASE WHEN is_percent_growth THEN growth || '%' ELSE format('{:,} MB', round(growth / 128)::BIGINT) END
           AS growth_step,
       CASE max_size_pages WHEN -1 THEN 'UNLIMITED'
            ELSE format('{:,.2f} GB', round(max_size_pages * 100 / 131072) / 100) END AS max_size
FROM ${parts/files} WHERE is_latest AND mount_point IS NOT NULL
