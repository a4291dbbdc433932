WITH split AS (
    SELECT DISTINCT server, captured_at, line_no, line_text,
           regexp_full_match(line_text, '("([^"]|"")*")?(,("([^"]|"")*")?){2}') AS is_well_formed,
           [nullif(replace(field[2:-2], '""', '"'), '')
                   FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|),', 1)] AS fields
    FROM log_lines WHERE log_name = 'event'
), checked AS (
    SELECT *, CASE WHEN regexp_full_match(fields[1], '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M')
                   THEN try_strptime(fields[1], '%m/%d/%Y %I:%M:%S %p') END AS parsed_at,
           CASE WHEN coalesce(line_text, '') = '' THEN 'blank' WHEN NOT is_well_formed THEN 'malformed'
                WHEN fields[1] = 'TimeCreated' THEN 'header' WHEN parsed_at IS NULL THEN 'bad_time' ELSE 'ok' END
                    AS verdict
    FROM split
)
SELECT server, captured_at, line_no, verdict, if(verdict = 'ok', parsed_at, NULL) AS event_at,
       if(verdict = 'ok', fields[2], NULL) AS provider, if(verdict = 'ok', fields[3], NULL) AS message
FROM checked
