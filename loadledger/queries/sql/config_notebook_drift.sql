WITH searched AS (
    SELECT job_name, folder, file_name,
        '(?:widgets\.(?:text|dropdown|combobox|multiselect)|getArgument)'
            || '\(\s*["'']([^"'']+)["'']\s*,\s*["'']([^"'']*)["'']' AS declaration,
        regexp_extract_all(source_text, declaration, 1) AS names,
        regexp_extract_all(source_text, declaration, 2) AS defaults,
        regexp_extract_all(source_text, '\.(?:saveAsTable|save)\(\s*f?["'']([^"'']+)["'']', 1)
            || regexp_extract_all(source_text, '\b(?:INSERT|MERGE)\s+INTO\s+([\w.{}]+)', 1) AS writes
    FROM notebook_sources
), written AS (
    SELECT job_name,
        lower(array_to_string([
            coalesce(nullif(defaults[list_position(['{' || name || '}' FOR name IN names], piece)], ''), piece)
            FOR piece IN regexp_extract_all(table_ref, '(?s)\{[^{}]+\}|.')
        ], '')) AS table_name
    FROM (SELECT *, unnest(writes) AS table_ref FROM searched)
)
SELECT job_name, target_table,
    CASE WHEN job_name NOT IN (SELECT job_name FROM notebook_sources) THEN 'no_notebooks'
         WHEN target_table IN (SELECT table_name FROM written w WHERE w.job_name = c.job_name) THEN 'written'
         WHEN job_name IN (SELECT job_name FROM written WHERE contains(table_name, '{')) THEN 'unresolved'
         ELSE 'not_written' END AS finding
FROM (SELECT DISTINCT job_name, lower(target_table) AS target_table FROM job_config WHERE active_flag = 'Y') c
