SELECT edf_job_run_item_id FROM source_records WHERE edf_job_run_item_id IS NOT NULL
EXCEPT
SELECT edf_job_run_item_id FROM audit_ledger
