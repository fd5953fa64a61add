WITH items AS (
    SELECT edf_job_run_item_id, min(batch_no) AS batch_no FROM audit_ledger WHERE processed_flag = 'N' GROUP BY ALL
), planned AS (
    SELECT * REPLACE (coalesce(
        batch_no,
        coalesce(greatest((SELECT max(batch_no) FROM audit_ledger), (SELECT max(batch_no) FROM final_target)), 0)
            + 1 + (row_number() OVER (PARTITION BY batch_no ORDER BY edf_job_run_item_id) - 1) // 100
    ) AS batch_no)
    FROM items
)
SELECT audit_id, edf_job_run_item_id, processed_flag,
    if(processed_flag = 'N', coalesce(l.batch_no, p.batch_no), l.batch_no) AS batch_no
FROM audit_ledger l LEFT JOIN planned p USING (edf_job_run_item_id)
