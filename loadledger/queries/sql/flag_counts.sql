SELECT processed_flag, count(*) AS record_count FROM audit_ledger GROUP BY ALL
