WITH deciding AS (
    SELECT * FROM ledger_changes
    WHERE change_type IN ('insert', 'update_postimage', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY audit_id ORDER BY commit_version DESC, change_type = 'delete' DESC, change_type = 'insert'
    ) = 1
), published AS (
    SELECT * EXCLUDE (change_type, commit_version, commit_ts) FROM deciding WHERE change_type != 'delete'
    UNION ALL
    SELECT * FROM ledger_backup ANTI JOIN deciding USING (audit_id)
), missing AS (
    SELECT *, if(audit_id IN (SELECT audit_id FROM published), 'update_postimage', 'insert') AS change_type
    FROM (SELECT * FROM audit_ledger EXCEPT SELECT * FROM published)
    UNION ALL
    SELECT *, if(audit_id IN (SELECT audit_id FROM audit_ledger), 'update_preimage', 'delete')
    FROM (SELECT * FROM published EXCEPT SELECT * FROM audit_ledger)
)
SELECT *,
    (SELECT coalesce(max(commit_version), 0) + 1 FROM ledger_changes) AS commit_version,
    TIMESTAMPTZ '2025-03-03 06:00:00+00' AS commit_ts
FROM missing
