SELECT * EXCLUDE (database_id, database_name, file_type) FROM ${parts/file_usage} WHERE database_name = 'tempdb'
