WITH chosen AS (
    SELECT edf_job_run_item_id FROM source_records WHERE edf_job_run_item_id IS NOT NULL
    EXCEPT
    SELECT edf_job_run_item_id FROM audit_ledger
)
SELECT
    (SELECT coalesce(max(audit_id), 0) FROM audit_ledger)
        + row_number() OVER (ORDER BY edf_job_run_item_id) AS audit_id,
    edf_job_run_item_id, 'N' AS processed_flag, NULL::VARCHAR AS run_status,
    0::BIGINT AS error_count, NULL::BIGINT AS batch_no
FROM chosen
