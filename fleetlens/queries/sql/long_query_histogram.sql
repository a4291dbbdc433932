WITH firsts AS (
    SELECT * FROM ${parts/sightings}
    WHERE kind = 'long' AND logged_at BETWEEN TIMESTAMP '2025-03-09 08:00' AND TIMESTAMP '2025-03-10 08:00'
    QUALIFY row_number() OVER (
        PARTITION BY server, lower(rtrim(database_name, ' ')), lower(rtrim(sql_text, ' ')) ORDER BY logged_at, row_id
    ) = 1
)
SELECT server, count(*) FILTER (elapsed_s < 300) AS under_5_min,
       count(*) FILTER (elapsed_s BETWEEN 300 AND 599) AS from_5_to_10_min,
       count(*) FILTER (elapsed_s BETWEEN 600 AND 1499) AS from_10_to_25_min,
       count(*) FILTER (elapsed_s >= 1500) AS from_25_min,
       count(row_id) AS total_queries
FROM fleet_servers LEFT JOIN firsts USING (server) GROUP BY server
