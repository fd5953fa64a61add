WITH RECURSIVE links AS (
    SELECT DISTINCT lower(src_table1) AS src, lower(target_table) AS dst
    FROM job_config WHERE active_flag = 'Y' AND src_table1 IS NOT NULL
), reach (src, dst) AS (
    SELECT src, dst FROM links WHERE src != dst
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
), behind_cycle AS (
    SELECT DISTINCT dst AS name FROM reach WHERE src IN (SELECT src FROM reach WHERE src = dst)
), walks (name, hops) AS (
    SELECT unnest([src, dst]), 0 FROM links
    UNION
    SELECT dst, hops + 1 FROM walks JOIN links ON src = name WHERE src != dst AND dst NOT IN (FROM behind_cycle)
)
SELECT w.name AS table_name, b.name IS NOT NULL AS blocked, max(hops) FILTER (b.name IS NULL) AS load_level
FROM walks w LEFT JOIN behind_cycle b ON b.name = w.name GROUP BY ALL
