WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY server, captured_at ORDER BY wait_ms DESC, wait_type)::INT AS wait_rank,
           sum(wait_ms) OVER (PARTITION BY server, captured_at)::BIGINT AS total
    FROM ${wait_intervals}
    WHERE tasks > 0 AND wait_type NOT IN (
        -- Wait types of idle background tasks.
        'BROKER_EVENTHANDLER', 'BROKER_RECEIVE_WAITFOR', 'BROKER_TASK_STOP', 'BROKER_TO_FLUSH', 'BROKER_TRANSMITTER',
        'CHECKPOINT_QUEUE', 'CHKPT', 'CLR_AUTO_EVENT', 'CLR_MANUAL_EVENT', 'CLR_SEMAPHORE', 'DBMIRRORING_CMD',
        'DBMIRROR_DBM_EVENT', 'DBMIRROR_EVENTS_QUEUE', 'DBMIRROR_WORKER_QUEUE', 'DIRTY_PAGE_POLL',
        'DISPATCHER_QUEUE_SEMAPHORE', 'EXECSYNC', 'FSAGENT', 'FT_IFTSHC_MUTEX', 'FT_IFTS_SCHEDULER_IDLE_WAIT',
        'HADR_CLUSAPI_CALL', 'HADR_FILESTREAM_IOMGR_IOCOMPLETION', 'HADR_LOGCAPTURE_WAIT', 'HADR_NOTIFICATION_DEQUEUE',
        'HADR_TIMER_TASK', 'HADR_WORK_QUEUE', 'KSOURCE_WAKEUP', 'LAZYWRITER_SLEEP', 'LOGMGR_QUEUE',
        'ONDEMAND_TASK_QUEUE', 'PWAIT_ALL_COMPONENTS_INITIALIZED', 'QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP',
        'QDS_PERSIST_TASK_MAIN_LOOP_SLEEP', 'QDS_SHUTDOWN_QUEUE', 'REQUEST_FOR_DEADLOCK_SEARCH', 'RESOURCE_QUEUE',
        'SERVER_IDLE_CHECK', 'SLEEP_BPOOL_FLUSH', 'SLEEP_DBSTARTUP', 'SLEEP_DCOMSTARTUP', 'SLEEP_MASTERDBREADY',
        'SLEEP_MASTERMDREADY', 'SLEEP_MASTERUPGRADED', 'SLEEP_MSDBSTARTUP', 'SLEEP_SYSTEMTASK', 'SLEEP_TASK',
        'SLEEP_TEMPDBSTARTUP', 'SNI_HTTP_ACCEPT', 'SP_SERVER_DIAGNOSTICS_SLEEP', 'SQLTRACE_BUFFER_FLUSH',
        'SQLTRACE_INCREMENTAL_FLUSH_SLEEP', 'SQLTRACE_WAIT_ENTRIES', 'WAITFOR', 'WAITFOR_TASKSHUTDOWN',
        'WAIT_FOR_RESULTS', 'WAIT_XTP_CKPT_CLOSE', 'WAIT_XTP_HOST_WAIT', 'WAIT_XTP_OFFLINE_CKPT_NEW_LOG',
        'XE_DISPATCHER_JOIN', 'XE_DISPATCHER_WAIT', 'XE_TIMER_EVENT'
    )
), preceded AS (
    SELECT w.*, coalesce(sum(earlier.wait_ms), 0) AS before_ms
    FROM ranked w LEFT JOIN ranked earlier
      ON w.server = earlier.server AND w.captured_at = earlier.captured_at AND earlier.wait_rank < w.wait_rank
    GROUP BY ALL
)
SELECT server, captured_at, wait_type, wait_rank, tasks,
       (wait_ms * 0.001)::DECIMAL(16, 2) AS wait_s,
       (signal_ms * 0.001)::DECIMAL(16, 2) AS signal_s,
       ((wait_ms - signal_ms) * 0.001)::DECIMAL(16, 2) AS resource_s,
       ((wait_ms * 20000 + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS percentage,
       (wait_ms * 100 // tasks * 0.00001)::DECIMAL(16, 4) AS avg_wait_s,
       (signal_ms * 100 // tasks * 0.00001)::DECIMAL(16, 4) AS avg_signal_s,
       ((wait_ms - signal_ms) * 100 // tasks * 0.00001)::DECIMAL(16, 4) AS avg_resource_s
FROM preceded WHERE total > 0 AND before_ms * 1000 < total * 999
