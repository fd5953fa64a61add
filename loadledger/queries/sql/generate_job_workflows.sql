WITH files AS (
    SELECT job_name, file_name, regexp_extract(file_name, '^Step([0-9]{1,9})_', 1)::INTEGER AS step_id,
        regexp_extract(file_name, '^Step[0-9]{1,9}_') || 'Task' AS notebook
    FROM notebook_sources
    WHERE folder = if(job_name IN (SELECT job_name FROM notebook_sources WHERE folder = 'fixed'), 'fixed', 'main')
        AND regexp_matches(file_name, '^Step[0-9]{1,9}_')
), steps AS (
    SELECT *, count(*) OVER job > 1 AS is_gated, step_id = max(step_id) OVER job AS is_last,
        lag(notebook || ',skip_step_' || step_id || ':true') OVER (PARTITION BY job_name ORDER BY step_id) AS awaited
    FROM files
    WINDOW job AS (PARTITION BY job_name)
    QUALIFY count(*) OVER job = count(DISTINCT step_id) OVER job
)
SELECT job_name, notebook AS task_key, step_id, file_name, NULL::VARCHAR AS task_condition,
    if(is_gated, 'check_step_' || step_id || ':true', NULL) AS depends_on, NULL::VARCHAR AS run_if,
    if(is_last, 3, NULL) AS max_retries, if(is_last, 2000, NULL) AS min_retry_interval_millis
FROM steps
UNION ALL
SELECT job_name, 'check_step_' || step_id, step_id, NULL, 'STEPID<=' || step_id, awaited,
    if(awaited IS NULL, NULL, 'AT_LEAST_ONE_SUCCESS'), NULL, NULL
FROM steps WHERE is_gated
UNION ALL
SELECT job_name, 'skip_step_' || step_id, step_id, NULL, '1<=1', 'check_step_' || step_id || ':false', NULL, NULL, NULL
FROM steps WHERE is_gated
