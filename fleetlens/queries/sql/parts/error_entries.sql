-- Error-log entries, each once however often it was exported.
SELECT DISTINCT server, logged_at, process_info, line_text FROM log_lines
WHERE log_name = 'error' AND logged_at IS NOT NULL
