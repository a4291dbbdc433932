SELECT server, captured_at, session_id,
       coalesce(abs(elapsed_ms) >= 600000 OR coalesce(cpu_ms, session_cpu_ms) >= 60000
                OR coalesce(logical_reads, session_logical_reads) >= 600000 OR session_physical_reads >= 700
                OR coalesce(page_writes, session_page_writes) >= 90 OR temp_pages / 128 >= 200
                OR memory_grant.requested_kb >= 262144, false) AS by_own_use,
       coalesce(total, 0) >= 300 AS by_blocking, coalesce(total, 0) AS blocked_s
FROM ${parts/sessions}
LEFT JOIN (SELECT server, captured_at, sum(wait_ms // 1000)::BIGINT AS total FROM ${blocking_pairs} GROUP BY ALL)
    USING (server, captured_at)
WHERE NOT is_collector AND host_name IS NOT NULL AND (by_own_use OR by_blocking)
