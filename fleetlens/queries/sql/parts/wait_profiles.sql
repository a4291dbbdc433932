-- How each server's time in resource waits divides among the resources.
SELECT server,
       sum(if(wait_type = 'SOS_SCHEDULER_YIELD', wait_ms, 0)) / sum(wait_ms) AS cpu_share,
       sum(if(starts_with(wait_type, 'PAGEIOLATCH'), wait_ms, 0)) / sum(wait_ms) AS data_io_share,
       sum(if(wait_type = 'WRITELOG', wait_ms, 0)) / sum(wait_ms) AS log_io_share,
       sum(if(wait_type = 'RESOURCE_SEMAPHORE', wait_ms, 0)) / sum(wait_ms) AS memory_share,
       sum(if(starts_with(wait_type, 'LCK_'), wait_ms, 0)) / sum(wait_ms) AS lock_share,
       sum(if(wait_type = 'ASYNC_NETWORK_IO', wait_ms, 0)) / sum(wait_ms) AS network_share
FROM ${wait_intervals}
WHERE regexp_full_match(wait_type,
    'SOS_SCHEDULER_YIELD|PAGEIOLATCH.*|WRITELOG|RESOURCE_SEMAPHORE|LCK_.*|ASYNC_NETWORK_IO')
GROUP BY server HAVING sum(wait_ms) > 0
