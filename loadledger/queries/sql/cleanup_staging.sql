WITH requests (request_no, table_name, cleanup_mode) AS (
    VALUES (1, 'absent_table', 'DELETE'), (2, 'final_target', 'DELETE'), (3, 'staging_target', 'drop'),
        (4, 'staging_target', 'truncate'), (5, 'staging_target', 'DELETE')
), sizes AS (
    SELECT 'final_target' AS table_name, count(*) AS size FROM final_target
    UNION ALL
    SELECT 'staging_target', count(*) FROM staging_target
), judged AS (
    SELECT *,
        CASE WHEN size IS NULL THEN 'SKIPPED'
             WHEN table_name NOT IN (SELECT target_table FROM job_config WHERE chg_final = 'CHG') THEN 'REFUSED'
             WHEN upper(cleanup_mode) NOT IN ('DELETE', 'TRUNCATE') THEN 'FAILED'
             ELSE 'SUCCESS' END AS status
    FROM requests LEFT JOIN sizes USING (table_name)
), emptied AS (
    SELECT *, min(request_no) FILTER (status = 'SUCCESS') OVER (PARTITION BY table_name) AS emptied_by FROM judged
)
SELECT request_no, table_name, cleanup_mode, status,
    if(emptied_by < request_no, 0, size) AS records_before,
    if(emptied_by <= request_no, 0, size) AS records_after
FROM emptied
