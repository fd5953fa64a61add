WITH checked AS (
    SELECT edf_job_run_item_id FROM audit_ledger WHERE processed_flag = 'Y'
    EXCEPT
    SELECT edf_job_run_item_id FROM audit_ledger WHERE processed_flag = 'N'
), loaded AS (
    SELECT * EXCLUDE (batch_no, load_ts) FROM final_target
), differing AS (
    SELECT DISTINCT edf_job_run_item_id, record_id, true AS differs
    FROM ((FROM source_records EXCEPT FROM loaded) UNION ALL (FROM loaded EXCEPT FROM source_records))
), counts AS (
    SELECT edf_job_run_item_id, record_id, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows
    FROM (SELECT edf_job_run_item_id, record_id, count(*) AS n FROM source_records GROUP BY ALL) s
    FULL JOIN (SELECT edf_job_run_item_id, record_id, count(*) AS n FROM loaded GROUP BY ALL) t
        USING (edf_job_run_item_id, record_id)
)
SELECT edf_job_run_item_id, record_id, source_rows, target_rows,
    CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra' WHEN differs THEN 'changed'
         WHEN source_rows != target_rows THEN 'copies' END AS finding
FROM counts JOIN checked USING (edf_job_run_item_id) LEFT JOIN differing USING (edf_job_run_item_id, record_id)
WHERE finding IS NOT NULL
