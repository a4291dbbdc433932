WITH known AS (
    SELECT DISTINCT *, captured_at::DATE AS day,
           dense_rank() OVER (PARTITION BY server ORDER BY captured_at::DATE DESC) AS age
    FROM storage_snapshots WHERE captured_at <= TIMESTAMP '2025-03-10 08:00'
), daily AS (
    SELECT * FROM known
    WHERE lower(database_name) NOT IN ('master', 'model', 'msdb', 'tempdb', 'dbadb', 'reportservertempdb')
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server, database_name, day)
), objects AS (
    SELECT server, age, database_name, NULL AS schema_name, NULL AS table_name, NULL AS row_count, size_mb FROM daily
    UNION ALL
    SELECT server, age, database_name, unnest(table_sizes, recursive := true) FROM daily
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY server, table_name IS NULL ORDER BY size_mb DESC NULLS LAST, database_name, schema_name, table_name
    )::INT AS size_rank
    FROM objects WHERE age = 1
), lines AS (
    SELECT r.server, size_rank, r.database_name, r.schema_name, r.table_name, r.row_count,
           string_agg(strftime(day, '%d-%m-%Y'), '|' ORDER BY day) AS dates,
           string_agg(CASE WHEN o.size_mb IS NULL THEN '—'
                           WHEN o.size_mb >= 1024 THEN ((o.size_mb * 100)::BIGINT + 512) // 1024 * 0.01 || ' GB'
                           ELSE o.size_mb || ' MB' END, '|' ORDER BY day) AS sizes
    FROM ranked r
    JOIN (SELECT DISTINCT server, day, age FROM known WHERE age <= 5) d ON d.server = r.server
    LEFT JOIN objects o ON o.server = r.server AND o.age = d.age AND o.database_name = r.database_name
         AND o.schema_name IS NOT DISTINCT FROM r.schema_name AND o.table_name IS NOT DISTINCT FROM r.table_name
    GROUP BY ALL
)
SELECT server, if(table_name IS NULL, 'top_databases', 'top_tables') AS section_name, * EXCLUDE (server) FROM lines
WHERE size_rank <= 10
UNION ALL
SELECT server, 'all_tables', * EXCLUDE (server) FROM lines WHERE table_name IS NOT NULL
