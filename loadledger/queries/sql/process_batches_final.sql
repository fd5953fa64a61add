WITH queued AS (
    SELECT edf_job_run_item_id, min(batch_no) AS batch_no
    FROM audit_ledger WHERE processed_flag = 'N' AND batch_no IS NOT NULL GROUP BY ALL
), taken AS (
    SELECT * FROM source_records JOIN queued USING (edf_job_run_item_id)
), batches AS (
    SELECT batch_no, count(*) AS item_count
    FROM audit_ledger WHERE processed_flag = 'N' AND batch_no IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT batch_no, item_count, count(record_id) AS row_count,
        min('Negative quantity in record ' || record_id) FILTER (quantity < 0) AS error
    FROM batches LEFT JOIN taken USING (batch_no) GROUP BY ALL
)
SELECT batch_no, item_count, error IS NULL AS success, if(error IS NULL, row_count, 0) AS rows_written,
    rows_written + (SELECT count(*) FROM final_target t WHERE t.batch_no = j.batch_no) AS target_rows,
    coalesce('ERROR processing batch ' || batch_no || ': ' || error, 'Loaded') AS result_text
FROM judged j
