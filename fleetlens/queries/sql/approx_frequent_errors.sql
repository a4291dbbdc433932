SELECT line_text AS message, count(*) AS estimated_entries, sum(count(*)) OVER ()::BIGINT AS total_entries
FROM ${parts/error_entries} WHERE line_text IS NOT NULL GROUP BY line_text
QUALIFY estimated_entries >= 0.009 * total_entries
