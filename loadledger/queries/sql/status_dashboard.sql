SELECT processed_flag, run_status,
    CASE WHEN processed_flag = 'N' THEN 'In Progress'
         WHEN processed_flag = 'Y' AND run_status = 'SUCCESS' THEN 'Completed'
         WHEN processed_flag = 'Y' AND run_status = 'FAILED' THEN 'Failed'
         ELSE 'Unknown' END AS status,
    count(*) AS record_count, min(create_ts) AS oldest, max(update_ts) AS newest
FROM audit_ledger GROUP BY ALL
