WITH pending AS (
    SELECT edf_job_run_item_id, batch_no, error_count FROM audit_ledger WHERE processed_flag = 'N'
    UNION ALL
    SELECT edf_job_run_item_id, NULL, 0 FROM source_records ANTI JOIN audit_ledger USING (edf_job_run_item_id)
), items AS (
    SELECT edf_job_run_item_id, min(batch_no) AS batch_no, max(error_count) AS errors
    FROM pending
    WHERE edf_job_run_item_id IS NOT NULL AND EXISTS (
        SELECT 1 FROM job_config WHERE job_name = 'LOAD_STOCK' AND src_table1 = 'source_records' AND active_flag = 'Y'
            AND target_table = 'final_target'
        HAVING NOT bool_and(chg_final IS NOT DISTINCT FROM 'CHG')
    )
    GROUP BY ALL
), planned AS (
    SELECT * REPLACE (coalesce(
        batch_no,
        coalesce(greatest((SELECT max(batch_no) FROM audit_ledger), (SELECT max(batch_no) FROM final_target)), 0)
            + 1 + (row_number() OVER (PARTITION BY batch_no ORDER BY edf_job_run_item_id) - 1) // 100
    ) AS batch_no)
    FROM items
), taken AS (
    SELECT * FROM source_records JOIN planned USING (edf_job_run_item_id)
), failing AS (
    SELECT DISTINCT batch_no FROM taken WHERE quantity < 0
), counted AS (
    SELECT *, batch_no IN (SELECT batch_no FROM failing) AS failed,
        (SELECT count(*) FROM source_records r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS source_count,
        (SELECT count(*) FROM final_target r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS earlier_count
    FROM planned i
)
SELECT edf_job_run_item_id, batch_no, if(failed, 'N', 'Y') AS processed_flag,
    CASE WHEN failed THEN 'FAILED' WHEN errors > 0 THEN 'COMPLETED_WITH_ERRORS' ELSE 'SUCCESS' END AS run_status,
    source_count, if(failed OR source_count = 0, earlier_count, source_count) AS target_count
FROM counted
