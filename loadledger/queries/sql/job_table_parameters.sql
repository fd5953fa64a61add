WITH searched AS (
    SELECT job_name, folder, file_name,
        '(?:widgets\.(?:text|dropdown|combobox|multiselect)|getArgument)'
            || '\(\s*["'']([^"'']+)["'']\s*,\s*["'']([^"'']*)["'']' AS declaration,
        regexp_extract_all(source_text, declaration, 1) AS names,
        regexp_extract_all(source_text, declaration, 2) AS defaults,
        regexp_extract_all(source_text, '\.(?:table|load)\(\s*f?["'']([^"'']+)["'']', 1)
            || regexp_extract_all(source_text, '\bFROM\s+([\w.{}]+)', 1) AS reads,
        regexp_extract_all(source_text, '\.(?:saveAsTable|save)\(\s*f?["'']([^"'']+)["'']', 1)
            || regexp_extract_all(source_text, '\b(?:INSERT|MERGE)\s+INTO\s+([\w.{}]+)', 1) AS writes
    FROM notebook_sources
), uses AS (
    SELECT *, 'read' AS direction, unnest(reads) AS table_ref FROM searched
    UNION ALL
    SELECT *, 'write', unnest(writes) FROM searched
), steps AS (
    SELECT job_name, folder, file_name, regexp_extract(file_name, '^Step([0-9]{1,9})_', 1)::INTEGER AS step_id
    FROM notebook_sources
    WHERE folder = if(job_name IN (SELECT job_name FROM notebook_sources WHERE folder = 'fixed'), 'fixed', 'main')
        AND regexp_matches(file_name, '^Step[0-9]{1,9}_')
), resolved AS (
    SELECT DISTINCT job_name, step_id, direction,
        (SELECT max(step_id) FROM steps p WHERE p.job_name = s.job_name AND p.step_id < s.step_id) AS previous,
        lower(array_to_string([
            coalesce(nullif(defaults[list_position(['{' || name || '}' FOR name IN names], piece)], ''), piece)
            FOR piece IN regexp_extract_all(table_ref, '(?s)\{[^{}]+\}|.')
        ], '')) AS table_name
    FROM steps s JOIN uses USING (job_name, folder, file_name)
), roles AS (
    SELECT r.*, if(r.direction = 'write' OR w.step_id IS NOT NULL, 't_target', 's_source') AS prefix
    FROM resolved r
    LEFT JOIN resolved w
        ON w.job_name = r.job_name AND w.step_id = r.previous AND w.table_name = r.table_name
        AND w.direction = 'write' AND NOT contains(w.table_name, '{')
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY job_name, prefix ORDER BY first_step, table_name) AS place
    FROM (SELECT *, min(step_id) OVER (PARTITION BY job_name, prefix, table_name) AS first_step FROM roles)
)
SELECT job_name, step_id, direction, table_name,
    if(max(place) OVER (PARTITION BY job_name, prefix) > 1, prefix || place, prefix) AS job_parameter
FROM numbered
