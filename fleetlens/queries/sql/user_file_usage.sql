SELECT f.* EXCLUDE (database_id) FROM ${parts/file_usage} f JOIN server_databases USING (server, database_id)
WHERE database_id > 4 AND state = 'ONLINE'
