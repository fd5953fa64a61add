SELECT row_number() OVER (ORDER BY edf_job_run_item_id) AS audit_id, edf_job_run_item_id,
    (row_number() OVER (ORDER BY edf_job_run_item_id) + 999) // 1000 AS batch_no,
    'Y' AS processed_flag, 'SUCCESS' AS run_status,
    count(*) AS source_count, count(*) AS target_count, 0::BIGINT AS error_count
FROM source_records WHERE edf_job_run_item_id IS NOT NULL
GROUP BY edf_job_run_item_id
