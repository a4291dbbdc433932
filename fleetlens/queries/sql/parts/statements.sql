-- The rows of a relation named requests with their statement. To count in UTF-16 code units, every
-- two-unit character is followed by U+FFFF while the text is cut.
SELECT * EXCLUDE (batch_text, units),
       CASE WHEN start_offset >= 0 AND (end_offset = -1 OR end_offset >= start_offset) THEN replace(
           regexp_replace(
               units[start_offset // 2 + 1 : if(end_offset = -1, len(units), end_offset // 2 + 1)],
               '^\x{FFFF}|[\x{10000}-\x{10FFFF}]$', chr(65533), 'g'),
           chr(65535), '')
       ELSE batch_text END AS statement_text
FROM requests LEFT JOIN (
    SELECT DISTINCT server, sql_handle, batch_text,
           regexp_replace(batch_text, '([\x{10000}-\x{10FFFF}])', '\1' || chr(65535), 'g') AS units
    FROM plan_cache
) USING (server, sql_handle)
