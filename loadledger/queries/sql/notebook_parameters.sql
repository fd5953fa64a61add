WITH searched AS (
    SELECT job_name, folder, file_name,
        '(?:widgets\.(?:text|dropdown|combobox|multiselect)|getArgument)'
            || '\(\s*["'']([^"'']+)["'']\s*,\s*["'']([^"'']*)["'']' AS declaration,
        regexp_extract_all(source_text, declaration, 1) AS names,
        regexp_extract_all(source_text, declaration, 2) AS defaults,
        regexp_extract_all(source_text, 'widgets\.get\(\s*["'']([^"'']+)["'']', 1) AS fetched
    FROM notebook_sources
)
SELECT DISTINCT job_name, folder, file_name, param, list_contains(names, param) AS declared,
    coalesce(defaults[list_position(names, param)], '') AS default_value
FROM (SELECT *, unnest(names || fetched) AS param FROM searched)
