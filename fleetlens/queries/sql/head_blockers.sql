SELECT server, session_id, logged_at, left(sql_text, 500) AS query_text, blocked_count, elapsed,
       elapsed_s // 60 AS blocked_minutes,
       CASE WHEN elapsed_s >= 600 OR blocked_count >= 5 THEN 'ACTION REQUIRED'
            WHEN elapsed_s >= 300 OR blocked_count >= 2 THEN 'WATCH' ELSE 'OK' END AS status
FROM ${parts/sightings}
WHERE kind = 'blocker' AND logged_at BETWEEN TIMESTAMP '2025-03-09 08:00' AND TIMESTAMP '2025-03-10 08:00'
  AND NOT regexp_matches(
      sql_text, 'ALTER INDEX|DBCC|BACKUP|CHECKDB|UPDATE STATISTICS|sp_updatestats|IndexOptimize|Maintenance|CREATE.*INDEX', 'is')
QUALIFY row_number() OVER (PARTITION BY server, session_id ORDER BY logged_at DESC, row_id DESC) = 1
