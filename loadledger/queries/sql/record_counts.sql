SELECT * REPLACE (
    (SELECT count(*) FROM source_records r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS source_count,
    (SELECT count(*) FROM final_target r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS target_count,
    TIMESTAMPTZ '2025-03-03 06:00:00+00' AS update_ts
)
FROM audit_ledger i WHERE processed_flag = 'N'
UNION ALL
SELECT * FROM audit_ledger WHERE processed_flag IS DISTINCT FROM 'N'
