WITH usable AS (
    SELECT server, lower(database_name) AS database_name, row_id, op_type, ended_at, compressed_bytes FROM admin_log a
    WHERE kind = 'backup' AND a.database_name IS NOT NULL AND media_set_id IS NOT NULL
      AND ended_at <= TIMESTAMP '2025-03-10 08:00'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY server, lower(a.database_name), op_type, ended_at)
), latest AS (
    SELECT * FROM usable QUALIFY ended_at = max(ended_at) OVER (PARTITION BY server, database_name, op_type)
), bases AS (
    SELECT * FROM latest WHERE op_type = 'D'
    UNION ALL
    SELECT i.* FROM latest i JOIN latest d USING (server, database_name)
    WHERE i.op_type = 'I' AND d.op_type = 'D' AND i.ended_at > d.ended_at
), chains AS (
    SELECT * FROM bases
    UNION ALL
    SELECT * FROM usable l
    WHERE op_type = 'L'
      AND ended_at > (SELECT max(ended_at) FROM bases b WHERE b.server = l.server AND b.database_name = l.database_name)
)
SELECT server, database_name, row_number() OVER by_time::INT AS step_no, row_id, op_type, ended_at,
       sum(coalesce(compressed_bytes, 0)) OVER by_time::BIGINT AS chain_bytes
FROM chains WINDOW by_time AS (PARTITION BY server, database_name ORDER BY ended_at)
