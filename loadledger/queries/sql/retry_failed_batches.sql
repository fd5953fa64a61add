WITH queued AS (
    SELECT edf_job_run_item_id, min(batch_no) AS batch_no
    FROM audit_ledger WHERE processed_flag = 'N' AND batch_no IS NOT NULL GROUP BY ALL
), taken AS (
    SELECT * FROM source_records JOIN queued USING (edf_job_run_item_id)
), failing AS (
    SELECT batch_no FROM taken WHERE quantity < 0 GROUP BY ALL
), tried AS (
    SELECT *, batch_no IN (SELECT batch_no FROM failing) AS retried,
        (SELECT count(*) FROM source_records r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS in_source,
        (SELECT count(*) FROM final_target r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS in_target
    FROM audit_ledger i WHERE processed_flag = 'N' AND batch_no IS NOT NULL
), counted AS (
    SELECT * REPLACE (if(retried, coalesce(error_count, 0) + 1, error_count) AS error_count) FROM tried
)
SELECT audit_id, edf_job_run_item_id, batch_no, 'Y' AS processed_flag,
    if(error_count > 0, 'COMPLETED_WITH_ERRORS', 'SUCCESS') AS run_status, error_count,
    if(retried, TIMESTAMPTZ '2025-03-03 07:00:00+00', TIMESTAMPTZ '2025-03-03 06:00:00+00') AS job_end_time,
    if(retried, 2, 1) AS attempts, if(in_source > 0, in_source, in_target) AS target_count
FROM counted
