WITH searched AS (
    SELECT job_name, folder, file_name,
        regexp_extract_all(source_text, '\.(?:table|load)\(\s*f?["'']([^"'']+)["'']', 1)
            || regexp_extract_all(source_text, '\bFROM\s+([\w.{}]+)', 1) AS reads,
        regexp_extract_all(source_text, '\.(?:saveAsTable|save)\(\s*f?["'']([^"'']+)["'']', 1)
            || regexp_extract_all(source_text, '\b(?:INSERT|MERGE)\s+INTO\s+([\w.{}]+)', 1) AS writes
    FROM notebook_sources
), uses AS (
    SELECT *, 'read' AS direction, unnest(reads) AS table_ref FROM searched
    UNION ALL
    SELECT *, 'write', unnest(writes) FROM searched
)
SELECT DISTINCT job_name, folder, file_name, direction, table_ref,
    coalesce(array_to_string([name FOR name, place IN names IF list_position(names, name) = place], ','), '') AS params
FROM (SELECT *, regexp_extract_all(table_ref, '\{(\w+)\}', 1) AS names FROM uses)
