SELECT * EXCLUDE (error_message, batch_no, notebook_name, create_ts, update_ts)
FROM audit_ledger ORDER BY create_ts DESC NULLS LAST, audit_id DESC LIMIT 20
