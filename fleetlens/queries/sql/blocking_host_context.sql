SELECT row_id, s.server, logged_at, blocked_count, p.captured_at AS polled_at, total_cpu, ple
FROM slow_queries s LEFT JOIN (SELECT * FROM ${parts/polls} WHERE total_cpu IS NOT NULL) p
  ON s.server = p.server AND p.captured_at BETWEEN logged_at - INTERVAL 60 MINUTE AND logged_at
WHERE kind = 'blocker'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY p.captured_at DESC) = 1
