WITH latest AS (
    SELECT * FROM batch_results
    QUALIFY row_number() OVER (
        PARTITION BY batch_no ORDER BY finished_ts DESC, run_id DESC, success, result_text DESC
    ) = 1
), failed AS (
    SELECT l.* REPLACE (
        'FAILED' AS run_status, coalesce(error_count, 0) + 1 AS error_count, left(result_text, 4000) AS error_message,
        TIMESTAMPTZ '2025-03-03 06:00:00+00' AS update_ts
    )
    FROM audit_ledger l JOIN latest r ON r.batch_no = l.batch_no WHERE processed_flag = 'N' AND NOT success
)
SELECT * FROM failed
UNION ALL
SELECT * FROM audit_ledger ANTI JOIN failed USING (audit_id)
