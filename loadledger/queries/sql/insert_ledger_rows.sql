SELECT request_id,
    (SELECT coalesce(max(audit_id), 0) FROM audit_ledger) + row_number() OVER (ORDER BY request_id) AS audit_id,
    edf_job_run_item_id,
    if(list_contains(named_columns, 'processed_flag'), processed_flag, coalesce(processed_flag, 'N')) AS processed_flag,
    run_status, NULL::TIMESTAMPTZ AS job_start_time, NULL::TIMESTAMPTZ AS job_end_time,
    NULL::BIGINT AS source_count, NULL::BIGINT AS target_count,
    if(list_contains(named_columns, 'error_count'), error_count, coalesce(error_count, 0)) AS error_count,
    NULL::VARCHAR AS error_message, batch_no, notebook_name,
    if(list_contains(named_columns, 'create_ts'), create_ts, coalesce(create_ts, run_ts)) AS create_ts,
    run_ts AS update_ts
FROM (SELECT DISTINCT *, TIMESTAMPTZ '2025-03-03 06:00:00+00' AS run_ts FROM ledger_inserts)
WHERE edf_job_run_item_id IS NOT NULL AND coalesce(processed_flag, 'N') IN ('Y', 'N')
