SELECT server, hex(job_id) AS job_id, captured_at, captured_at + to_minutes(coalesce(utc_offset_min, 0)) AS local_at,
       started_at, date_sub('second', started_at, captured_at) AS running_s
FROM (SELECT *, unnest(activity, recursive := true) FROM agent_jobs) LEFT JOIN fleet_servers USING (server)
WHERE NOT is_deleted AND upper(rtrim(job_name, ' ')) = 'DBA_ARCHIVAL' AND started_at IS NOT NULL AND stopped_at IS NULL
  AND local_at::TIME BETWEEN TIME '05:30' AND TIME '06:00'
