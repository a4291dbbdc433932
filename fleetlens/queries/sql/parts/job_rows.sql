-- Distinct history rows that have a real start, with that start and their duration unpacked.
SELECT * FROM (
    SELECT DISTINCT *,
           CASE WHEN run_date BETWEEN 10000000 AND 99999999 AND run_time BETWEEN 0 AND 235959
                THEN try_strptime(printf('%d %06d', run_date, run_time), '%Y%m%d %H%M%S') END AS started_at,
           CASE WHEN run_duration >= 0 AND run_duration % 100 < 60 AND run_duration // 100 % 100 < 60
                THEN run_duration::BIGINT // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100 END
                    AS duration_s
    FROM job_history
) WHERE started_at IS NOT NULL
