WITH queued AS (
    SELECT * FROM audit_ledger WHERE processed_flag = 'N' AND batch_no IS NOT NULL
), taken AS (
    SELECT *
    FROM source_records
    JOIN (SELECT edf_job_run_item_id, min(batch_no) AS batch_no FROM queued GROUP BY ALL) USING (edf_job_run_item_id)
), counted AS (
    SELECT batch_no, item_count, count(record_id) AS row_count, count(*) FILTER (quantity < 0) AS negative
    FROM (SELECT batch_no, count(*) AS item_count FROM queued GROUP BY ALL) LEFT JOIN taken USING (batch_no)
    GROUP BY ALL
)
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM batch_results) AS run_id, batch_no, item_count,
    negative = 0 AS success,
    if(
        negative = 0,
        format('batch {}: {} rows for {} items', batch_no, row_count, item_count),
        format('ERROR processing batch {}: {} negative quantities', batch_no, negative)
    ) AS result_text,
    TIMESTAMPTZ '2025-03-03 06:00:00+00' AS finished_ts
FROM counted
