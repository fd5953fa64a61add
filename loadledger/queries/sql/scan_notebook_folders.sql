WITH steps AS (
    SELECT job_name, folder, file_name, regexp_extract(file_name, '^Step([0-9]{1,9})_', 1)::INTEGER AS step_id
    FROM notebook_sources
    WHERE folder = if(job_name IN (SELECT job_name FROM notebook_sources WHERE folder = 'fixed'), 'fixed', 'main')
        AND regexp_matches(file_name, '^Step[0-9]{1,9}_')
)
SELECT *, (row_number() OVER (PARTITION BY job_name ORDER BY step_id, file_name))::INTEGER AS step_order,
    (SELECT max(step_id) FROM steps p WHERE p.job_name = s.job_name AND p.step_id < s.step_id) AS previous_step_id
FROM steps s
