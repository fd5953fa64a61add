SELECT DISTINCT edf_job_run_item_id FROM audit_ledger WHERE processed_flag = 'N'
