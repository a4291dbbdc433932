SELECT server, database_id, object_id, column_id, database_name, s.name AS schema_name, t.name AS table_name,
       c.name AS column_name, y.name AS data_type,
       row_number() OVER (PARTITION BY server, database_id ORDER BY s.name NULLS FIRST, t.name NULLS FIRST, column_id,
           object_id)::INT AS line_no
FROM (SELECT server, database_id, database_name, unnest(cat_columns, recursive := true) FROM server_databases) c
JOIN (SELECT server, database_id, unnest(cat_tables, recursive := true) FROM server_databases) t
    USING (server, database_id, object_id)
JOIN (SELECT server, database_id, unnest(cat_schemas, recursive := true) FROM server_databases) s
    USING (server, database_id, schema_id)
JOIN (SELECT server, database_id, unnest(cat_types, recursive := true) FROM server_databases) y
    USING (server, database_id, type_id)
WHERE lower(y.name) IN ('date', 'datetime', 'datetime2', 'smalldatetime', 'time', 'datetimeoffset')
