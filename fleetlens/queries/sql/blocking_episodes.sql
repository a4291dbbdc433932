WITH marked AS (
    SELECT *, coalesce(logged_at >= lag(logged_at) OVER by_time + INTERVAL 10 MINUTE, true) AS opens
    FROM ${parts/sightings} WHERE kind = 'blocker' AND logged_at IS NOT NULL
    WINDOW by_time AS (PARTITION BY server, session_id ORDER BY logged_at)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY server, session_id ORDER BY logged_at) AS episode FROM marked
)
SELECT server, session_id, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS sightings,
       max(blocked_count) AS max_blocked, max(elapsed_s) AS max_elapsed_s
FROM numbered GROUP BY server, session_id, episode
