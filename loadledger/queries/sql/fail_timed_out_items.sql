SELECT audit_id, edf_job_run_item_id, batch_no, processed_flag, 'FAILED' AS run_status,
    coalesce(error_count, 0) + 1 AS error_count, 'Still running after the timeout of 3600 seconds' AS error_message,
    TIMESTAMPTZ '2025-03-03 06:00:00+00' AS update_ts,
    (epoch_us(TIMESTAMPTZ '2025-03-03 06:00:00+00') - epoch_us(job_start_time)) // 1000000 AS running_seconds
FROM audit_ledger
WHERE processed_flag = 'N' AND run_status = 'RUNNING' AND job_start_time < TIMESTAMPTZ '2025-03-03 05:00:00+00'
