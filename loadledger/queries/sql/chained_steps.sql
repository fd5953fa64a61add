WITH searched AS (
    SELECT job_name, folder, file_name,
        try_cast(regexp_extract(file_name, '^Step([0-9]{1,9})_', 1) AS INTEGER) AS step_id,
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
), resolved AS (
    SELECT DISTINCT job_name, folder, step_id, direction,
        lower(array_to_string([
            coalesce(nullif(defaults[list_position(['{' || name || '}' FOR name IN names], piece)], ''), piece)
            FOR piece IN regexp_extract_all(table_ref, '(?s)\{[^{}]+\}|.')
        ], '')) AS table_name
    FROM uses WHERE step_id IS NOT NULL
), steps AS (
    SELECT job_name, folder, step_id, lag(step_id) OVER (PARTITION BY job_name, folder ORDER BY step_id) AS previous
    FROM searched WHERE step_id IS NOT NULL GROUP BY job_name, folder, step_id
)
SELECT r.job_name, r.folder, r.step_id, r.table_name, w.step_id AS chained_from
FROM resolved r
JOIN steps USING (job_name, folder, step_id)
LEFT JOIN resolved w
    ON w.job_name = r.job_name AND w.folder = r.folder AND w.step_id = previous AND w.table_name = r.table_name
    AND w.direction = 'write' AND NOT contains(w.table_name, '{')
WHERE r.direction = 'read'
