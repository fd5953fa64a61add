WITH items AS (
    SELECT edf_job_run_item_id FROM source_records
    UNION SELECT edf_job_run_item_id FROM audit_ledger
    UNION SELECT edf_job_run_item_id FROM final_target
), counts AS (
    SELECT edf_job_run_item_id,
        (SELECT count(*) FROM source_records r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS source_rows,
        (SELECT count(*) FROM audit_ledger r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS ledger_rows,
        (SELECT count(*) FROM final_target r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS target_rows
    FROM items i WHERE edf_job_run_item_id IS NOT NULL
), states AS (
    SELECT edf_job_run_item_id, bool_or(processed_flag = 'N') AS pending,
        bool_or(processed_flag = 'Y' AND run_status = 'SUCCESS') AS succeeded
    FROM audit_ledger GROUP BY ALL
)
SELECT counts.*,
    CASE WHEN target_rows > 0 AND ledger_rows = 0 THEN 'unaudited'
         WHEN ledger_rows = 0 THEN 'unregistered'
         WHEN pending AND source_rows = 0 THEN 'source_gone'
         WHEN succeeded AND source_rows > 0 AND target_rows = 0 THEN 'never_loaded' END AS finding
FROM counts LEFT JOIN states USING (edf_job_run_item_id)
WHERE finding IS NOT NULL
