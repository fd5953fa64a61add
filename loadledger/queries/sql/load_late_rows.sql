WITH last_loads AS (
    SELECT edf_job_run_item_id, job_start_time, batch_no FROM audit_ledger
    WHERE processed_flag = 'Y' AND job_start_time IS NOT NULL
        AND edf_job_run_item_id NOT IN (SELECT edf_job_run_item_id FROM audit_ledger WHERE processed_flag = 'N')
    QUALIFY row_number() OVER (PARTITION BY edf_job_run_item_id ORDER BY job_start_time DESC, audit_id DESC) = 1
)
SELECT record_id, edf_job_run_item_id, stock_id, ingest_ts, amount, batch_no,
    (epoch_us(ingest_ts) - epoch_us(job_start_time)) // 1000000 AS late_seconds
FROM source_records
JOIN last_loads USING (edf_job_run_item_id)
ANTI JOIN final_target USING (edf_job_run_item_id, record_id)
WHERE ingest_ts > job_start_time
