WITH steps AS (
    SELECT job_name, folder, file_name, regexp_extract(file_name, '^Step([0-9]{1,9})_', 1)::INTEGER AS step_id
    FROM notebook_sources
    WHERE folder = if(job_name IN (SELECT job_name FROM notebook_sources WHERE folder = 'fixed'), 'fixed', 'main')
        AND regexp_matches(file_name, '^Step[0-9]{1,9}_')
)
SELECT job_name, count(*) AS file_count FROM notebook_sources ANTI JOIN steps USING (job_name) GROUP BY ALL
