WITH RECURSIVE touches AS (
    SELECT job_name, lower(target_table) AS name FROM job_config WHERE active_flag = 'Y'
    UNION
    SELECT job_name, lower(src_table1) FROM job_config WHERE active_flag = 'Y' AND src_table1 IS NOT NULL
), labels (job_name, label) AS (
    SELECT job_name, job_name FROM touches
    UNION
    SELECT b.job_name, label FROM labels JOIN touches a USING (job_name) JOIN touches b USING (name)
    WHERE label < b.job_name
), members AS (
    SELECT job_name, min(label) AS group_name FROM labels GROUP BY ALL
), sizes AS (
    SELECT group_name, count(DISTINCT job_name) AS job_count, count(DISTINCT name) AS table_count
    FROM members JOIN touches USING (job_name) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_name)
