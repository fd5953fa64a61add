WITH pending AS (
    SELECT edf_job_run_item_id, batch_no, error_count FROM audit_ledger WHERE processed_flag = 'N'
    UNION ALL
    SELECT edf_job_run_item_id, NULL, 0 FROM source_records ANTI JOIN audit_ledger USING (edf_job_run_item_id)
), items AS (
    SELECT edf_job_run_item_id, min(batch_no) AS batch_no, max(error_count) AS errors
    FROM pending
    WHERE edf_job_run_item_id IS NOT NULL AND EXISTS (
        SELECT 1 FROM job_config WHERE job_name = 'LOAD_STOCK' AND src_table1 = 'source_records' AND active_flag = 'Y'
            AND target_table = 'staging_target'
        HAVING bool_and(chg_final IS NOT DISTINCT FROM 'CHG')
    )
    GROUP BY ALL
), planned AS (
    SELECT * REPLACE (coalesce(
        batch_no,
        coalesce(greatest((SELECT max(batch_no) FROM audit_ledger), (SELECT max(batch_no) FROM staging_target)), 0)
            + 1 + (row_number() OVER (PARTITION BY batch_no ORDER BY edf_job_run_item_id) - 1) // 100
    ) AS batch_no)
    FROM items
), taken AS (
    SELECT * FROM source_records JOIN planned USING (edf_job_run_item_id)
), failing AS (
    SELECT DISTINCT batch_no FROM taken WHERE quantity < 0
)
SELECT batch_no, count(DISTINCT edf_job_run_item_id) AS item_count, count(*) AS row_count,
    sum(amount)::DECIMAL(24, 2) AS total_amount, 0::BIGINT AS rows_left
FROM taken ANTI JOIN failing USING (batch_no)
GROUP BY batch_no
