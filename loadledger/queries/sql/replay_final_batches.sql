WITH replays AS (
    SELECT DISTINCT batch_no FROM audit_ledger WHERE processed_flag = 'N' AND batch_no IS NOT NULL
), members AS (
    SELECT DISTINCT edf_job_run_item_id, batch_no FROM audit_ledger JOIN replays USING (batch_no)
), rebuilt AS (
    SELECT batch_no, amount FROM source_records JOIN members USING (edf_job_run_item_id)
    UNION ALL
    SELECT batch_no, amount FROM final_target ANTI JOIN replays USING (batch_no)
)
SELECT batch_no, EXISTS (SELECT 1 FROM replays r WHERE r.batch_no = b.batch_no) AS replayed,
    (SELECT count(*) FROM final_target r WHERE r.batch_no IS NOT DISTINCT FROM b.batch_no) AS rows_before,
    (SELECT count(*) FROM rebuilt r WHERE r.batch_no IS NOT DISTINCT FROM b.batch_no) AS rows_after,
    (SELECT sum(amount)::DECIMAL(24, 2) FROM rebuilt r WHERE r.batch_no IS NOT DISTINCT FROM b.batch_no) AS amount_after
FROM (SELECT batch_no FROM final_target UNION SELECT batch_no FROM replays) b
