WITH reopened AS (
    SELECT *,
        (SELECT count(*) FROM source_records r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS in_source,
        (SELECT count(*) FROM final_target r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS rows_before
    FROM audit_ledger i WHERE processed_flag = 'Y' AND run_status = 'FAILED'
)
SELECT audit_id, edf_job_run_item_id, if(in_source > 0, 'Y', 'N') AS processed_flag,
    CASE WHEN in_source = 0 THEN 'FAILED' WHEN error_count > 0 THEN 'COMPLETED_WITH_ERRORS' ELSE 'SUCCESS' END
        AS run_status,
    rows_before, if(in_source > 0, in_source, rows_before) AS rows_after
FROM reopened
