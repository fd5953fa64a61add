SELECT * REPLACE (
    'Y' AS processed_flag,
    CASE WHEN error_count > 0 THEN 'COMPLETED_WITH_ERRORS' WHEN run_status = 'FAILED' THEN 'FAILED' ELSE 'SUCCESS' END
        AS run_status,
    TIMESTAMPTZ '2025-03-03 06:00:00+00' AS job_end_time,
    TIMESTAMPTZ '2025-03-03 06:00:00+00' AS update_ts
)
FROM audit_ledger WHERE processed_flag = 'N'
UNION ALL
SELECT * FROM audit_ledger WHERE processed_flag IS DISTINCT FROM 'N'
