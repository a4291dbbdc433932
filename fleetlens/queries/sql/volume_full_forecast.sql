WITH points AS (
    SELECT server, mount_point, date_sub('microsecond', TIMESTAMP '2025-03-10 08:00', captured_at) / 86400e6 AS x,
           min(available_bytes) / 1073741824 AS y
    FROM ${parts/volume_readings} WHERE captured_at <= TIMESTAMP '2025-03-10 08:00' GROUP BY ALL
)
SELECT server, mount_point, count(*) AS points,
       if(abs(regr_slope(y, x)) < 1e-6, 0, regr_slope(y, x)) AS gb_per_day,
       if(abs(regr_intercept(y, x)) < 1e-6, 0, regr_intercept(y, x)) AS free_gb,
       CASE WHEN gb_per_day < -0.001 THEN greatest(free_gb / -gb_per_day, 0) END AS days_to_full
FROM points GROUP BY server, mount_point HAVING count(*) >= 3
