SELECT server, database_name, file_id, file_name, size_pages // 128 AS size_mb, used_pages // 128 AS used_mb,
       ceil(used_mb / 5)::BIGINT AS target_free_mb, used_mb + target_free_mb AS target_size_mb,
       size_mb - target_size_mb AS excess_mb
FROM ${parts/files} WHERE is_latest AND excess_mb > 0
