WITH seen AS (
    SELECT * FROM (
        SELECT server, captured_at, database_id, database_name,
               max(captured_at) OVER (PARTITION BY server) AS latest_at,
               unnest(table_sizes, recursive := true)
        FROM (SELECT DISTINCT * FROM storage_snapshots) WHERE captured_at <= TIMESTAMP '2025-03-10 08:00'
    ) WHERE size_mb IS NOT NULL
), grown AS (
    SELECT *, (size_mb - first(size_mb) OVER by_time)::DECIMAL(18, 2) AS growth_mb,
           first(captured_at) OVER by_time AS first_seen_at
    FROM seen WINDOW by_time AS (PARTITION BY server, database_name, schema_name, table_name ORDER BY captured_at)
), dated AS (
    SELECT server, database_id, schema_name, table_name, count(*)::INT AS date_columns
    FROM ${date_column_inventory} WHERE lower(data_type) <> 'time' GROUP BY ALL
)
SELECT server, row_number() OVER (PARTITION BY server ORDER BY growth_mb DESC, database_name, schema_name,
           table_name)::INT AS growth_rank,
       database_name, schema_name, table_name, size_mb, row_count, growth_mb, first_seen_at, date_columns
FROM grown JOIN dated USING (server, database_id, schema_name, table_name)
WHERE captured_at = latest_at AND growth_mb > 0 QUALIFY growth_rank <= 10
