WITH queued AS (
    SELECT edf_job_run_item_id, min(batch_no) AS batch_no
    FROM audit_ledger WHERE processed_flag = 'N' AND batch_no IS NOT NULL GROUP BY ALL
), taken AS (
    SELECT * FROM source_records JOIN queued USING (edf_job_run_item_id)
), failing AS (
    SELECT batch_no FROM taken WHERE quantity < 0 GROUP BY ALL
), chosen AS (
    SELECT DISTINCT edf_job_run_item_id FROM source_records
    WHERE edf_job_run_item_id IN (SELECT edf_job_run_item_id FROM audit_ledger WHERE processed_flag = 'N')
        OR (edf_job_run_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM audit_ledger WHERE processed_flag = 'N'))
), pending AS (
    SELECT edf_job_run_item_id, error_count, batch_no FROM audit_ledger WHERE processed_flag = 'N'
    UNION ALL
    SELECT edf_job_run_item_id, 0, NULL FROM chosen
), appended AS (
    SELECT edf_job_run_item_id FROM taken ANTI JOIN failing USING (batch_no)
), target AS (
    SELECT edf_job_run_item_id FROM final_target UNION ALL SELECT * FROM appended
), job AS (
    SELECT EXISTS (
        SELECT 1 FROM job_config WHERE job_name = 'LOAD_STOCK' AND src_table1 = 'source_records' AND active_flag = 'Y'
            AND target_table = 'final_target'
        HAVING NOT bool_and(chg_final IS NOT DISTINCT FROM 'CHG')
    ) AS configured
)
SELECT (SELECT count(*) FROM chosen) AS registered_items,
    (SELECT count(DISTINCT batch_no) FROM pending) AS total_batches,
    (SELECT count(*) FROM failing) AS failed_batches,
    (SELECT count(*) FROM appended) AS rows_appended,
    (SELECT count(*) FROM target SEMI JOIN pending USING (edf_job_run_item_id)) AS target_count,
    (SELECT count(*) FROM pending) AS finalized_rows,
    (SELECT count(*) FROM pending WHERE error_count > 0) AS finalized_with_errors,
    if(EXISTS (SELECT 1 FROM failing), 'PARTIAL_SUCCESS', 'SUCCESS') AS status
FROM job WHERE configured
UNION ALL
SELECT 0, 0, 0, 0, 0, 0, 0, 'FAILED' FROM job WHERE NOT configured
