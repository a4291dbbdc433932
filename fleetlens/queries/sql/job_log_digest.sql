SELECT server, coalesce(client, '') || ' | ' || server || ' | MSSQL | SQL Agent Job Logs (Last 1 Hour)' AS subject,
       count(row_id) AS step_count,
       coalesce('{"AgentJobLogs":[' || string_agg(
           '{"JobName":' || to_json(job_name) || concat(
               ',"StepName":' || to_json(step_name), ',"RunDateTime":"', strftime(started_at, '%Y-%m-%dT%H:%M:%S'), '"',
               ',"RunStatus":' || to_json(run_status), ',"Message":' || to_json(message), '}'),
           ',' ORDER BY started_at DESC, row_id DESC
       ) || ']}', 'No SQL Agent job events in the last 1 hour.') AS body
FROM fleet_servers LEFT JOIN ${job_step_log} USING (server) GROUP BY server, client
