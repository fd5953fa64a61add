SELECT edf_job_run_item_id, audit_id, batch_no, run_status,
    count(*) OVER (PARTITION BY edf_job_run_item_id) - 1 AS removed_rows
FROM audit_ledger WHERE processed_flag = 'N'
QUALIFY row_number() OVER (PARTITION BY edf_job_run_item_id ORDER BY batch_no NULLS LAST, audit_id) = 1
