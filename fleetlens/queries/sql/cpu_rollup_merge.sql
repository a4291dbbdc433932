SELECT server, date_trunc('hour', captured_at) AS hour_start, count(*) AS polls, count(total_cpu) AS samples,
       sum(total_cpu)::BIGINT AS cpu_sum, min(total_cpu) AS min_cpu, max(total_cpu) AS max_cpu,
       max(received_at) AS last_received_at
FROM ${parts/polls} GROUP BY ALL
