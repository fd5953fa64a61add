SELECT 'audit_ledger' AS table_name, 'audit_id' AS column_name, 'primary_key' AS rule, count(*) AS violations
FROM (SELECT 1 FROM audit_ledger GROUP BY audit_id HAVING count(*) > 1)
UNION ALL SELECT 'job_config', 'job_name,target_table', 'primary_key', count(*)
FROM (SELECT 1 FROM job_config GROUP BY job_name, target_table HAVING count(*) > 1)
UNION ALL SELECT 'audit_ledger', 'audit_id', 'not_null', count(*)
FROM audit_ledger WHERE audit_id IS NULL
UNION ALL SELECT 'audit_ledger', 'edf_job_run_item_id', 'not_null', count(*)
FROM audit_ledger WHERE edf_job_run_item_id IS NULL
UNION ALL SELECT 'audit_ledger', 'processed_flag', 'check', count(*)
FROM audit_ledger WHERE processed_flag NOT IN ('Y', 'N')
UNION ALL SELECT 'audit_ledger', 'edf_job_run_item_id', 'length', count(*)
FROM audit_ledger WHERE length(edf_job_run_item_id) > 255
UNION ALL SELECT 'audit_ledger', 'processed_flag', 'length', count(*)
FROM audit_ledger WHERE length(processed_flag) > 1
UNION ALL SELECT 'audit_ledger', 'run_status', 'length', count(*)
FROM audit_ledger WHERE length(run_status) > 50
UNION ALL SELECT 'audit_ledger', 'error_message', 'length', count(*)
FROM audit_ledger WHERE length(error_message) > 4000
UNION ALL SELECT 'audit_ledger', 'notebook_name', 'length', count(*)
FROM audit_ledger WHERE length(notebook_name) > 255
UNION ALL SELECT 'job_config', 'job_name', 'not_null', count(*)
FROM job_config WHERE job_name IS NULL
UNION ALL SELECT 'job_config', 'target_table', 'not_null', count(*)
FROM job_config WHERE target_table IS NULL
UNION ALL SELECT 'job_config', 'job_name', 'length', count(*)
FROM job_config WHERE length(job_name) > 255
UNION ALL SELECT 'job_config', 'src_table1', 'length', count(*)
FROM job_config WHERE length(src_table1) > 255
UNION ALL SELECT 'job_config', 'target_table', 'length', count(*)
FROM job_config WHERE length(target_table) > 255
UNION ALL SELECT 'job_config', 'chg_final', 'length', count(*)
FROM job_config WHERE length(chg_final) > 50
UNION ALL SELECT 'job_config', 'desc_text', 'length', count(*)
FROM job_config WHERE length(desc_text) > 500
UNION ALL SELECT 'job_config', 'active_flag', 'length', count(*)
FROM job_config WHERE length(active_flag) > 1
