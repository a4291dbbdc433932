WITH requests AS (SELECT * FROM ${parts/sessions} WHERE sql_handle IS NOT NULL)
SELECT server, captured_at, session_id, statement_text, left(input_buffer, 4000) AS outer_command
FROM ${parts/statements}
