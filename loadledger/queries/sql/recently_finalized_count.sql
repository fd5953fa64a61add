SELECT count(*) AS updated_count FROM audit_ledger
WHERE processed_flag = 'Y' AND update_ts >= TIMESTAMPTZ '2025-03-03 05:59:00+00'
