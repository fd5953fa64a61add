WITH RECURSIVE links AS (
    SELECT DISTINCT lower(src_table1) AS src, lower(target_table) AS dst
    FROM job_config WHERE active_flag = 'Y' AND src_table1 IS NOT NULL
), reach (src, dst) AS (
    SELECT src, dst FROM links WHERE src != dst
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
), longest_possible AS (
    SELECT src, count(*) AS hops FROM reach GROUP BY src
), walks (src, dst, hops) AS (
    SELECT src, dst, 1 FROM links
    UNION
    SELECT w.src, l.dst, w.hops + 1
    FROM walks w JOIN links l ON l.src = w.dst JOIN longest_possible p ON p.src = w.src AND w.hops < p.hops
)
SELECT src AS table_name, dst AS downstream_table, min(hops) AS hops FROM walks WHERE src != dst GROUP BY ALL
