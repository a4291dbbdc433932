SELECT server, captured_at, wait_type, p.captured_at AS previous_at,
       coalesce(w.wait_ms < p.wait_ms OR w.signal_ms < p.signal_ms OR w.tasks < p.tasks, false) AS is_reset,
       w.wait_ms - if(is_reset, 0, coalesce(p.wait_ms, 0)) AS wait_ms,
       w.signal_ms - if(is_reset, 0, coalesce(p.signal_ms, 0)) AS signal_ms,
       w.tasks - if(is_reset, 0, coalesce(p.tasks, 0)) AS tasks
FROM (SELECT *, lag(d) OVER (PARTITION BY server, wait_type ORDER BY captured_at) AS p
    FROM (SELECT DISTINCT * FROM wait_stats) d) w
