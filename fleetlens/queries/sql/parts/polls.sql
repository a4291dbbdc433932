-- Distinct polls with their total CPU, page life expectancy and probe status.
SELECT * EXCLUDE (readings), len(readings) > 0 AS lists_ple, list_max(readings) AS ple
FROM (
    SELECT DISTINCT server, captured_at, received_at, engine_cpu::BIGINT + other_cpu AS total_cpu,
           CASE WHEN ping_ok = false THEN 'SERVER DOWN' WHEN port_ok IS NOT TRUE THEN 'SQL SERVER DOWN' ELSE 'UP' END
               AS status,
           [c.counter_value FOR c IN counters
            IF lower(rtrim(c.object_name, ' ')) = 'sqlserver:buffer manager'
               AND lower(rtrim(c.counter_name, ' ')) = 'page life expectancy'] AS readings
    FROM host_polls
)
