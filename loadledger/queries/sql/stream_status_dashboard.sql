WITH weighted AS (
    SELECT *, 1 AS weight FROM ledger_backup
    UNION ALL BY NAME
    SELECT DISTINCT *, if(change_type IN ('insert', 'update_postimage'), 1, -1) AS weight
    FROM ledger_changes WHERE change_type IN ('insert', 'update_postimage', 'delete', 'update_preimage')
)
SELECT batch_no,
    CASE WHEN processed_flag = 'N' THEN 'In Progress'
         WHEN processed_flag = 'Y' AND run_status = 'SUCCESS' THEN 'Completed'
         WHEN processed_flag = 'Y' AND run_status = 'FAILED' THEN 'Failed'
         ELSE 'Unknown' END AS status,
    sum(weight)::BIGINT AS record_count
FROM weighted GROUP BY ALL HAVING sum(weight) != 0
