SELECT server, captured_at, session_id, blocker_id, if(is_deadlocked, NULL, reached) AS head_session_id,
       if(is_deadlocked, NULL, len(path))::INT AS depth,
       if(is_deadlocked, NULL, count(*) OVER (PARTITION BY server, captured_at, reached)) AS head_waiters, is_deadlocked
FROM (SELECT *, list_contains(path, reached) AS is_deadlocked FROM ${parts/walks})
