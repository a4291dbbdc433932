WITH escaped AS (
    SELECT *, [replace(replace(replace(replace(field, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(13), '&#x0D;')
               FOR field IN [process_info, line_text]] AS fields
    FROM ${recent_error_log}
)
SELECT server, coalesce(client, '') || ' | ' || server || ' | MSSQL | Error Logs - Last 1 Hour' AS subject,
       count(logged_at) AS entry_count,
       coalesce('<ErrorLogs>' || string_agg(
           '<log><LogDate>' || strftime(logged_at, '%Y-%m-%dT%H:%M:%S.%g') || '</LogDate>'
           || concat('<ProcessInfo>' || fields[1] || '</ProcessInfo>', '<Text>' || fields[2] || '</Text>', '</log>'),
           '' ORDER BY logged_at, process_info NULLS FIRST, line_text NULLS FIRST
       ) || '</ErrorLogs>', 'No errors found in last hour.') AS body
FROM fleet_servers LEFT JOIN escaped USING (server) GROUP BY server, client
