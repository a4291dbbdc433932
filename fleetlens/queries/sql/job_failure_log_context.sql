WITH steps AS (
    SELECT *, started_at + to_seconds(coalesce(duration_s, 0)) AS ended_at FROM ${parts/job_rows}
    WHERE step_no > 0 AND run_status = 0
), paired AS (
    SELECT s.*, logged_at, line_text, abs(date_sub('microsecond', logged_at, ended_at)) AS distance
    FROM steps s LEFT JOIN ${parts/error_entries} e
      ON s.server = e.server AND logged_at BETWEEN started_at AND ended_at + INTERVAL 5 MINUTE
)
SELECT row_id, server, hex(job_id) AS job_id, step_no, started_at, ended_at, count(logged_at) AS entry_count,
       first(logged_at ORDER BY distance, logged_at) FILTER (line_text IS NOT NULL) AS nearest_at,
       first(line_text ORDER BY distance, logged_at, line_text) FILTER (line_text IS NOT NULL) AS nearest_text
FROM paired GROUP BY ALL
