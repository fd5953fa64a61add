SELECT DISTINCT edf_job_run_item_id FROM source_records
WHERE edf_job_run_item_id IN (SELECT edf_job_run_item_id FROM audit_ledger WHERE processed_flag = 'N')
    OR (edf_job_run_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM audit_ledger WHERE processed_flag = 'N'))
