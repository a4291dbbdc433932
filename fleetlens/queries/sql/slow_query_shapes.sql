-- Without look-behind, the text is split into words, numbers and single characters, and the numbers are masked.
WITH unquoted AS (
    SELECT *, regexp_extract_all(regexp_replace(sql_text, $$'([^']|'')*'$$, '?', 'g'),
               '(?s)[0-9]+(\.[0-9]+)?|[A-Za-z_]\w*|.') AS tokens
    FROM ${parts/sightings} WHERE kind = 'long' AND sql_text IS NOT NULL
), masked AS (
    SELECT *, array_to_string([CASE WHEN t[1] BETWEEN '0' AND '9' THEN '?' WHEN ascii(t) < 128 THEN lower(t) ELSE t END
                               FOR t IN tokens], '') AS plain
    FROM unquoted
)
SELECT trim(regexp_replace(plain, '[ \t\r\n]+', ' ', 'g'), ' ') AS shape, count(*) AS sightings,
       count(DISTINCT server) AS servers,
       count(DISTINCT (server, session_id, start_time)) AS executions, max(elapsed_s) AS max_elapsed_s
FROM masked GROUP BY ALL
