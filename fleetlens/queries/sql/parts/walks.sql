-- Every waiter's walk from blocker to blocker, one row per hop, until it ends or would repeat a session.
WITH RECURSIVE waits AS (
    SELECT * FROM ${blocking_pairs} WHERE session_id <> blocker_id
), walks AS (
    SELECT server, captured_at, session_id, blocker_id, blocker_id AS reached, [session_id] AS path,
           wait_ms AS max_wait_ms FROM waits
    UNION ALL
    SELECT k.server, k.captured_at, k.session_id, k.blocker_id, w.blocker_id, list_append(path, reached),
           greatest(max_wait_ms, wait_ms)
    FROM walks k JOIN waits w ON w.server = k.server AND w.captured_at = k.captured_at AND w.session_id = reached
    WHERE NOT list_contains(path, reached)
)
SELECT * FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY server, captured_at, session_id)
