WITH queued AS (
    SELECT edf_job_run_item_id, min(batch_no) AS batch_no
    FROM audit_ledger WHERE processed_flag = 'N' AND batch_no IS NOT NULL GROUP BY ALL
)
SELECT * FROM source_records JOIN queued USING (edf_job_run_item_id)
