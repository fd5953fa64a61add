WITH queued AS (
    SELECT edf_job_run_item_id, min(batch_no) AS batch_no
    FROM audit_ledger WHERE processed_flag = 'N' AND batch_no IS NOT NULL GROUP BY ALL
), taken AS (
    SELECT * FROM source_records JOIN queued USING (edf_job_run_item_id)
), failing AS (
    SELECT batch_no FROM taken WHERE quantity < 0 GROUP BY ALL
)
SELECT *, TIMESTAMPTZ '2025-03-03 06:00:00+00' AS load_ts, 'N' AS processed_flag
FROM taken ANTI JOIN failing USING (batch_no)
