SELECT batch_no, count(*) AS item_count,
    min(edf_job_run_item_id) AS first_item_id, max(edf_job_run_item_id) AS last_item_id
FROM audit_ledger WHERE processed_flag = 'N' AND batch_no IS NOT NULL
GROUP BY ALL ORDER BY ALL
