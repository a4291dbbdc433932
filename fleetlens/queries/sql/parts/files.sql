-- Every distinct observation of a database file, telling whether it is from the server's latest capture.
SELECT server, captured_at, database_id, database_name,
       captured_at = max(captured_at)
         FILTER (captured_at <= TIMESTAMP '2025-03-10 08:00') OVER (PARTITION BY server) AS is_latest,
       unnest(db_files, recursive := true)
FROM (SELECT DISTINCT * FROM storage_snapshots)
