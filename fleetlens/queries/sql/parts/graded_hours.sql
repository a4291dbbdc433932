-- Server hours graded from the top waits in a relation named kept.
SELECT *, CASE
    WHEN cpu_pct > 40 OR data_io_pct > 40 OR network_pct > 15 OR log_io_pct >= 20 OR lock_pct >= 10 THEN 'ACTION'
    WHEN cpu_pct >= 20 OR data_io_pct >= 25 OR network_pct >= 5 OR memory_pct > 0 THEN 'WATCH'
    ELSE 'OK' END AS status
FROM (
    SELECT server, date_trunc('hour', captured_at) AS hour_start,
           sum(if(wait_type = 'SOS_SCHEDULER_YIELD', percentage, 0))::DECIMAL(18, 2) AS cpu_pct,
           sum(if(starts_with(wait_type, 'PAGEIOLATCH'), percentage, 0))::DECIMAL(18, 2) AS data_io_pct,
           sum(if(wait_type = 'WRITELOG', percentage, 0))::DECIMAL(18, 2) AS log_io_pct,
           sum(if(wait_type = 'RESOURCE_SEMAPHORE', percentage, 0))::DECIMAL(18, 2) AS memory_pct,
           sum(if(starts_with(wait_type, 'LCK_'), percentage, 0))::DECIMAL(18, 2) AS lock_pct,
           sum(if(wait_type = 'ASYNC_NETWORK_IO', percentage, 0))::DECIMAL(18, 2) AS network_pct
    FROM kept WHERE wait_type <> 'SOS_WORK_DISPATCHER' GROUP BY ALL
)
