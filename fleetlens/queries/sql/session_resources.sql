SELECT server, captured_at, session_id, coalesce(cpu_ms, session_cpu_ms) AS cpu_ms,
       coalesce(logical_reads, session_logical_reads) AS logical_reads,
       coalesce(physical_reads, session_physical_reads) AS physical_reads,
       coalesce(page_writes, session_page_writes) AS page_writes, (temp_pages * 0.0078125)::DECIMAL(18, 2) AS temp_mb,
       g.name AS group_name, p.name AS pool_name,
       q.* EXCLUDE (server, sql_handle, plan_handle, start_offset, end_offset)
FROM (SELECT *, workload_group AS group_id FROM ${parts/sessions})
LEFT JOIN (SELECT server, sql_handle, unnest(query_stats, recursive := true) FROM (SELECT DISTINCT * FROM plan_cache)) q
     USING (server, sql_handle, plan_handle, start_offset, end_offset)
LEFT JOIN (SELECT server, unnest(workload_groups, recursive := true) FROM fleet_servers) g USING (server, group_id)
LEFT JOIN (SELECT server, unnest(pools, recursive := true) FROM fleet_servers) p USING (server, pool_id)
