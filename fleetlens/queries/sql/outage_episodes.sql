WITH islands AS (
    SELECT *, lead(captured_at) OVER by_time AS next_at,
           row_number() OVER by_time - row_number() OVER (PARTITION BY server, status = 'UP' ORDER BY captured_at)
               AS island
    FROM ${parts/polls} WINDOW by_time AS (PARTITION BY server ORDER BY captured_at)
)
SELECT server, min(captured_at) AS started_at, max(captured_at) AS last_down_at,
       arg_max_null(next_at, captured_at) AS recovered_at,
       date_sub('second', started_at, recovered_at) AS duration_s, count(*) AS down_polls,
       count(*) FILTER (status = 'SERVER DOWN') AS ping_failures, min(status) AS status
FROM islands WHERE status <> 'UP' GROUP BY server, island
