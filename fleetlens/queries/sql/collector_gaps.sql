WITH captures AS (
    SELECT * FROM (
        SELECT server, 'wait_stats' AS feed, captured_at FROM wait_stats UNION SELECT server, 'host_polls', captured_at
        FROM host_polls
    ) WHERE captured_at BETWEEN TIMESTAMP '2025-03-08' AND TIMESTAMP '2025-03-10 08:00'
      AND server IN (SELECT server FROM fleet_servers)
), marks AS (
    SELECT * FROM captures
    UNION SELECT server, unnest(['wait_stats', 'host_polls']), TIMESTAMP '2025-03-08' FROM fleet_servers
    UNION SELECT server, unnest(['wait_stats', 'host_polls']), TIMESTAMP '2025-03-10 08:00' FROM fleet_servers
), gaps AS (
    SELECT server, feed, captured_at AS gap_start,
           lead(captured_at) OVER (PARTITION BY server, feed ORDER BY captured_at) AS gap_end
    FROM marks
)
SELECT *, date_sub('second', gap_start, gap_end) AS gap_s,
       NOT EXISTS (FROM captures c WHERE c.server = g.server AND c.feed = g.feed AND c.captured_at > gap_start)
           AS is_open
FROM gaps g WHERE gap_end > gap_start + to_hours(if(feed = 'wait_stats', 3, 1))
