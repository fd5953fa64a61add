SELECT count(*) AS old_count FROM audit_ledger
WHERE processed_flag = 'Y' AND update_ts < TIMESTAMPTZ '2025-02-01 06:00:00+00'
