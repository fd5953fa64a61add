SELECT count(*) AS target_count FROM final_target
WHERE edf_job_run_item_id IN (SELECT edf_job_run_item_id FROM audit_ledger WHERE processed_flag = 'N')
