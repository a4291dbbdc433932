WITH recent AS (
    SELECT * FROM ${parts/database_events}
    WHERE event_at BETWEEN TIMESTAMP '2025-03-10 07:00' AND TIMESTAMP '2025-03-10 08:00'
)
SELECT server, coalesce(client, '') || ' | ' || server || ' | MSSQL | Windows Event Logs (Last 1 Hour)' AS subject,
       count(event_at) AS event_count,
       coalesce(string_agg(
           'Time: ' || strftime(event_at, '%Y-%m-%d %H:%M:%S') || chr(13) || 'Provider: ' || provider || chr(13)
           || 'Message: ' || message || chr(13) || repeat('-', 49) || chr(13),
           chr(13) ORDER BY event_at, provider, message
       ), 'No Windows event logs related to SQL Server in the last 1 hour.') AS body
FROM fleet_servers LEFT JOIN recent USING (server) GROUP BY server, client
