SELECT *, source_count - target_count AS difference
FROM (
    SELECT edf_job_run_item_id,
        (SELECT count(*) FROM source_records r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS source_count,
        (SELECT count(*) FROM final_target r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS target_count
    FROM (SELECT DISTINCT edf_job_run_item_id FROM audit_ledger WHERE processed_flag = 'N') i
)
