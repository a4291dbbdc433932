SELECT server, row_number() OVER (PARTITION BY server ORDER BY last_updated DESC, row_id DESC)::INT AS line_no,
       source_table, target_table, coalesce(filter_text, 'No Filter') AS filter_text, row_count, last_updated
FROM admin_log WHERE kind = 'archival' AND last_updated::DATE = DATE '2025-03-09' AND row_count > 0
