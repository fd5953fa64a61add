SELECT *, if(audit_id IN (SELECT audit_id FROM ledger_backup), 'update_postimage', 'insert') AS change_type
FROM (SELECT * FROM audit_ledger EXCEPT SELECT * FROM ledger_backup)
UNION ALL
SELECT *, if(audit_id IN (SELECT audit_id FROM audit_ledger), 'update_preimage', 'delete')
FROM (SELECT * FROM ledger_backup EXCEPT SELECT * FROM audit_ledger)
