WITH patterns(direction, pattern, quotes) AS (
    VALUES ('read', '\.(?:table|load)\(\s*f?["'']([^"'']+)["'']', 1),
        ('read', '\bFROM\s+([\w.{}]+)', 0),
        ('write', '\.(?:saveAsTable|save)\(\s*f?["'']([^"'']+)["'']', 1),
        ('write', '\b(?:INSERT|MERGE)\s+INTO\s+([\w.{}]+)', 0)
), steps AS (
    SELECT job_name, file_name, source_text, regexp_extract(file_name, '^Step([0-9]{1,9})_', 1)::INTEGER AS step_id,
        '(?:widgets\.(?:text|dropdown|combobox|multiselect)|getArgument)'
            || '\(\s*["'']([^"'']+)["'']\s*,\s*["'']([^"'']*)["'']' AS declaration,
        regexp_extract_all(source_text, declaration, 1) AS names,
        regexp_extract_all(source_text, declaration, 2) AS defaults,
        regexp_extract_all(source_text, 'widgets\.get\(\s*["'']([^"'']+)["'']', 1) AS fetched
    FROM notebook_sources
    WHERE folder = if(job_name IN (SELECT job_name FROM notebook_sources WHERE folder = 'fixed'), 'fixed', 'main')
        AND regexp_matches(file_name, '^Step[0-9]{1,9}_')
), searched AS (
    -- The text is cut behind every match, so that the lengths of the pieces tell where the matches end.
    SELECT * EXCLUDE (source_text), regexp_extract_all(source_text, pattern, 1) AS refs,
        [length(cut) FOR cut IN string_split(regexp_replace(source_text, pattern, '\0' || chr(1), 'g'), chr(1))] AS cuts
    FROM steps, patterns
), resolved AS (
    SELECT job_name, file_name, step_id, direction, table_ref, list_sum(cuts[1:number]) - quotes AS name_end,
        (SELECT max(step_id) FROM steps p WHERE p.job_name = s.job_name AND p.step_id < s.step_id) AS previous,
        lower(array_to_string([
            coalesce(nullif(defaults[list_position(['{' || name || '}' FOR name IN names], piece)], ''), piece)
            FOR piece IN regexp_extract_all(table_ref, '(?s)\{[^{}]+\}|.')
        ], '')) AS table_name
    FROM (SELECT *, unnest(refs) AS table_ref, generate_subscripts(refs, 1) AS number FROM searched) s
), roles AS (
    SELECT *, direction = 'write' OR NOT contains(table_name, '{') AND EXISTS (
        FROM resolved w
        WHERE w.job_name = r.job_name AND w.step_id = r.previous AND w.table_name = r.table_name
            AND w.direction = 'write'
    ) AS is_target
    FROM resolved r
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY job_name, is_target ORDER BY first_step, table_name) AS place
    FROM (SELECT *, min(step_id) OVER (PARTITION BY job_name, is_target, table_name) AS first_step FROM roles)
), numbered AS (
    SELECT *, if(max(place) OVER (PARTITION BY job_name, is_target) > 1, place::VARCHAR, '') AS suffix,
        string_split(table_ref, '.') AS parts
    FROM ranked
), fed AS (
    SELECT job_name, file_name, parts[-back] AS part, min([
        lpad((name_end - length(array_to_string(parts[-back:], '.')))::VARCHAR, 10, '0'),
        if(is_target, ['t_target', 't_schema', 't_catalog'], ['s_source', 's_schema', 's_catalog'])[back] || suffix
    ])[2] AS job_param
    FROM numbered, range(1, 4) places(back)
    WHERE back <= len(parts)
    GROUP BY ALL
)
SELECT p.*, if(param IN ('env', 'ENV', 'environment'), 'environment', coalesce(f.job_param, param)) AS job_param
FROM (SELECT DISTINCT job_name, file_name, step_id, unnest(names || fetched) AS param FROM steps) p
LEFT JOIN fed f ON f.job_name = p.job_name AND f.file_name = p.file_name AND f.part = '{' || param || '}'
