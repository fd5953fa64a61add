WITH deciding AS (
    SELECT * FROM ledger_changes
    WHERE change_type IN ('insert', 'update_postimage', 'delete') AND commit_ts <= TIMESTAMPTZ '2025-03-01 04:30:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY audit_id ORDER BY commit_version DESC, change_type = 'delete' DESC, change_type = 'insert'
    ) = 1
)
SELECT * EXCLUDE (change_type, commit_version, commit_ts) FROM deciding WHERE change_type != 'delete'
UNION ALL
SELECT * FROM ledger_backup ANTI JOIN deciding USING (audit_id)
