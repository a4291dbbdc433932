WITH latest AS (
    SELECT DISTINCT * FROM log_lines WHERE log_name = 'drive' AND captured_at <= TIMESTAMP '2025-03-10 08:00'
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server)
), drives AS (
    SELECT server, line_no, rtrim(split_part(line_text, '|', 1), ' ') AS drive,
           try_cast(regexp_extract(line_text, '\|([^%]*)%', 1) AS DECIMAL(36, 20)) AS capacity,
           try_cast(regexp_extract(line_text, '\|[^%]*%([^*]*)', 1) AS DECIMAL(36, 20)) AS free
    FROM latest WHERE regexp_matches(line_text, '^[A-Za-z]:[^|]*\| *\d{1,15}(\.\d+)? *% *\d{1,15}(\.\d+)? *\*')
)
SELECT server, line_no, drive, (floor(capacity)::BIGINT + 512) // 1024 AS total_gb,
       total_gb - (floor(free)::BIGINT + 512) // 1024 AS used_gb, total_gb - used_gb AS free_gb,
       round((round(capacity) - round(free))::BIGINT * 1000 // nullif(round(capacity)::BIGINT, 0) * 0.1)::BIGINT
           AS pct_full,
       coalesce(pct_full > 90, false) AS is_flagged
FROM drives
