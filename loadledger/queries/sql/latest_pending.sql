SELECT * FROM audit_ledger WHERE processed_flag = 'N' ORDER BY create_ts DESC NULLS LAST, audit_id DESC LIMIT 10
