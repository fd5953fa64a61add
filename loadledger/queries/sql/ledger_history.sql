SELECT commit_version, max(commit_ts) AS commit_ts,
    count(DISTINCT audit_id) FILTER (change_type = 'insert') AS inserted_rows,
    count(DISTINCT audit_id) FILTER (change_type = 'update_postimage') AS updated_rows,
    count(DISTINCT audit_id) FILTER (change_type = 'delete') AS deleted_rows
FROM ledger_changes GROUP BY ALL ORDER BY commit_version DESC
