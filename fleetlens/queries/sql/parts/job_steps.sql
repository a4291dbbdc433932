-- Step attempts of existing jobs, with the job's details and the step's name.
SELECT h.*, job_name, job_owner, category, is_enabled,
       [s.step_name FOR s IN steps IF s.step_no = h.step_no][1] AS step_name
FROM ${parts/job_rows} h JOIN agent_jobs j USING (server, job_id)
WHERE h.step_no > 0 AND NOT is_deleted
