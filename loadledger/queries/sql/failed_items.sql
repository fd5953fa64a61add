SELECT audit_id, edf_job_run_item_id, run_status, error_count, error_message, job_start_time, job_end_time
FROM audit_ledger WHERE run_status = 'FAILED' ORDER BY job_start_time DESC NULLS LAST, audit_id DESC
