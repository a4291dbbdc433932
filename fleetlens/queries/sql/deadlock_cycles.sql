WITH stuck AS (
    SELECT *, list_min(path[list_position(path, reached):]) AS first_session_id FROM ${parts/walks}
    WHERE list_contains(path, reached)
)
SELECT server, captured_at, first_session_id, array_to_string(path, ' > ') AS cycle_path,
       len(path)::INT AS cycle_length,
       count(*) OVER (PARTITION BY server, captured_at, first_session_id) - len(path) AS stuck_behind, max_wait_ms
FROM stuck QUALIFY session_id = first_session_id
