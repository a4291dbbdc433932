SELECT server, row_number() OVER (PARTITION BY server ORDER BY count(*) DESC, line_text)::INT AS line_no,
       line_text AS message,
       count(*) AS occurrences, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM ${parts/error_entries}
WHERE line_text IS NOT NULL AND logged_at BETWEEN TIMESTAMP '2025-03-09 08:00' AND TIMESTAMP '2025-03-10 08:00'
GROUP BY server, line_text
