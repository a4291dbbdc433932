SELECT server, database_id, object_id, database_name, schema_name, table_name, count(*)::INT AS column_count,
       string_agg(format('{} ({})', column_name, data_type), ', ' ORDER BY column_id) AS date_columns
FROM ${date_column_inventory} WHERE column_name IS NOT NULL GROUP BY ALL
