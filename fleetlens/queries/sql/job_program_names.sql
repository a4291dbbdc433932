SELECT s.server, captured_at, session_id, job_name,
       coalesce(program_name[:29] || '"' || job_name || '"' || program_name[64:], program_name) AS resolved_program
FROM ${parts/sessions} s LEFT JOIN (SELECT * FROM agent_jobs WHERE NOT is_deleted) j
  ON j.server = s.server AND upper(program_name[32:63]) = hex(job_id)
