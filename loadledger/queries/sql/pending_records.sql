SELECT * EXCLUDE (error_message, create_ts, update_ts) FROM audit_ledger WHERE processed_flag = 'N'
