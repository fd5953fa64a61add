WITH ended AS (
    SELECT * FROM audit_ledger WHERE processed_flag = 'Y' AND job_end_time IS NOT NULL
)
SELECT f.audit_id, f.edf_job_run_item_id, f.job_end_time AS failed_ts, s.audit_id AS recovery_audit_id,
    (epoch_us(s.job_end_time) - epoch_us(f.job_end_time)) // 1000000 AS recovery_seconds
FROM ended f
LEFT JOIN ended s
    ON s.edf_job_run_item_id = f.edf_job_run_item_id AND s.run_status = 'SUCCESS' AND s.job_end_time > f.job_end_time
WHERE f.run_status = 'FAILED'
QUALIFY row_number() OVER (PARTITION BY f.audit_id ORDER BY s.job_end_time, s.audit_id) = 1
