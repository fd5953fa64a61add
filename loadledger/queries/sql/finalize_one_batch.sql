WITH batch AS (
    SELECT * FROM audit_ledger WHERE batch_no = (SELECT min(batch_no) FROM audit_ledger WHERE processed_flag = 'N')
)
SELECT batch_no,
    CASE WHEN processed_flag = 'Y' THEN run_status
         WHEN error_count > 0 THEN 'COMPLETED_WITH_ERRORS'
         WHEN run_status = 'FAILED' THEN 'FAILED'
         ELSE 'SUCCESS' END AS run_status,
    count(*) AS record_count,
    sum(source_count)::BIGINT AS total_source_records,
    sum(target_count)::BIGINT AS total_target_records,
    sum(error_count)::BIGINT AS total_errors,
    (
        SELECT count(*) FROM final_target
        WHERE edf_job_run_item_id IN (SELECT edf_job_run_item_id FROM batch WHERE processed_flag = 'N')
    ) AS target_rows
FROM batch
WHERE processed_flag = 'N' OR (processed_flag = 'Y' AND update_ts >= TIMESTAMPTZ '2025-03-03 05:00:00+00')
GROUP BY 1, 2
