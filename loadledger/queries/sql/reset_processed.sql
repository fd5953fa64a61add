SELECT * REPLACE (if(processed_flag = 'Y', 'N', processed_flag) AS processed_flag) FROM audit_ledger
