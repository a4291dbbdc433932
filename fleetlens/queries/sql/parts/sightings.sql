-- Slow-query sightings with their elapsed time in seconds.
SELECT *, CASE WHEN regexp_full_match(elapsed, '[0-9]{1,6}:[0-5][0-9]:[0-5][0-9]') THEN
    split_part(elapsed, ':', 1)::BIGINT * 3600 + split_part(elapsed, ':', 2)::BIGINT * 60
        + split_part(elapsed, ':', 3)::BIGINT
    END AS elapsed_s
FROM slow_queries
