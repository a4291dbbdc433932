-- The one blocking pair that describes each session.
SELECT s.server, s.captured_at, s.session_id, p AS pair
FROM ${parts/sessions} s JOIN ${blocking_pairs} p
  ON s.server = p.server AND s.captured_at = p.captured_at AND s.session_id IN (p.session_id, p.blocker_id)
QUALIFY row_number() OVER (
    PARTITION BY s.server, s.captured_at, s.session_id ORDER BY p.session_id <> s.session_id, p.wait_ms DESC,
    p.session_id
) = 1
