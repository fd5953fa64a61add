WITH searched AS (
    SELECT job_name, folder, file_name,
        '(?:widgets\.(?:text|dropdown|combobox|multiselect)|getArgument)'
            || '\(\s*["'']([^"'']+)["'']\s*,\s*["'']([^"'']*)["'']' AS declaration,
        regexp_extract_all(source_text, declaration, 1) AS names,
        regexp_extract_all(source_text, declaration, 2) AS defaults,
        regexp_extract_all(source_text, 'widgets\.get\(\s*["'']([^"'']+)["'']', 1) AS fetched
    FROM notebook_sources
), steps AS (
    SELECT job_name, folder, file_name, regexp_extract(file_name, '^Step([0-9]{1,9})_', 1)::INTEGER AS step_id
    FROM notebook_sources
    WHERE folder = if(job_name IN (SELECT job_name FROM notebook_sources WHERE folder = 'fixed'), 'fixed', 'main')
        AND regexp_matches(file_name, '^Step[0-9]{1,9}_')
), used AS (
    SELECT *, defaults[list_position(names, param)] AS declared_default
    FROM (SELECT *, unnest(names || fetched) AS param FROM searched JOIN steps USING (job_name, folder, file_name))
)
SELECT job_name, if(param IN ('env', 'ENV'), 'environment', param) AS job_parameter,
    coalesce(first(declared_default ORDER BY step_id, file_name, param) FILTER (declared_default IS NOT NULL), '')
        AS default_value,
    count(DISTINCT file_name) AS file_count, count(DISTINCT declared_default) > 1 AS conflicting
FROM used GROUP BY 1, 2
