WITH chosen AS (
    SELECT edf_job_run_item_id FROM source_records WHERE edf_job_run_item_id IS NOT NULL
    EXCEPT
    SELECT edf_job_run_item_id FROM audit_ledger
)
SELECT
    (SELECT coalesce(max(audit_id), 0) FROM audit_ledger)
        + row_number() OVER (ORDER BY edf_job_run_item_id) AS audit_id,
    edf_job_run_item_id, 'N' AS processed_flag, NULL::VARCHAR AS run_status,
    NULL::TIMESTAMPTZ AS job_start_time, NULL::TIMESTAMPTZ AS job_end_time,
    NULL::BIGINT AS source_count, NULL::BIGINT AS target_count, 0::BIGINT AS error_count,
    NULL::VARCHAR AS error_message, NULL::BIGINT AS batch_no, NULL::VARCHAR AS notebook_name,
    NULL::TIMESTAMPTZ AS create_ts, TIMESTAMPTZ '2025-03-03 06:00:00+00' AS update_ts
FROM chosen
WHERE EXISTS (
    SELECT 1 FROM job_config WHERE job_name = 'LOAD_STOCK' AND src_table1 = 'source_records' AND active_flag = 'Y'
)
