SELECT * FROM ${parts/error_entries}
WHERE logged_at BETWEEN TIMESTAMP '2025-03-10 07:00' AND TIMESTAMP '2025-03-10 08:00'
