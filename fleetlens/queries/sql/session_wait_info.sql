WITH waits AS (
    SELECT server, captured_at, session_id, 'now' AS scope, unnest(waiting_tasks) AS w FROM ${parts/sessions}
    UNION ALL
    SELECT server, captured_at, session_id, 'ever', unnest(session_waits) FROM ${parts/sessions}
), items AS (
    SELECT server, captured_at, session_id, scope, w.wait_type AS name, sum(w.wait_ms) AS total,
           name || ' (' || max(w.wait_ms) || ' ms)' AS item
    FROM waits WHERE w.wait_type IS NOT NULL AND w.wait_ms IS NOT NULL GROUP BY 1, 2, 3, 4, 5
), lists AS (
    SELECT server, captured_at, session_id,
           string_agg(item || ' ', '' ORDER BY total DESC, name) FILTER (scope = 'now') AS current_waits,
           array_to_string((list(item ORDER BY total DESC, name) FILTER (scope = 'ever' AND total > 5))[:5], ', ')
               AS top_session_waits
    FROM items GROUP BY ALL
)
SELECT server, captured_at, session_id, current_waits, top_session_waits,
       CASE WHEN status <> 'sleeping' THEN coalesce(current_waits, pair.wait_type || ' (' || pair.wait_ms || ')') END
           AS wait_info
FROM ${parts/sessions}
LEFT JOIN lists USING (server, captured_at, session_id)
LEFT JOIN ${parts/session_pairs} USING (server, captured_at, session_id)
