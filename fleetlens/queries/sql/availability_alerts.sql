SELECT server, captured_at, status,
       if(status = 'SERVER DOWN', 'Database Server Unreachable', 'TCP Port 1433 Unreachable') AS alert_type,
       if(status = 'SERVER DOWN', 'ALERT - Database Server Down - ', 'ALERT - SQL Server Down - ') || server AS subject
FROM ${parts/polls} WHERE status <> 'UP'
