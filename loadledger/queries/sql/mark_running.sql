WITH started AS (
    SELECT * FROM audit_ledger WHERE processed_flag = 'N' AND batch_no IS NOT NULL
    QUALIFY count(*) FILTER (run_status = 'RUNNING') OVER (PARTITION BY batch_no) = 0
)
SELECT * REPLACE (
    'RUNNING' AS run_status, '/loads/stock' AS notebook_name,
    TIMESTAMPTZ '2025-03-03 06:00:00+00' AS job_start_time, TIMESTAMPTZ '2025-03-03 06:00:00+00' AS update_ts
)
FROM started
UNION ALL
SELECT * FROM audit_ledger ANTI JOIN started USING (audit_id)
