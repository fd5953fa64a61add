WITH starts AS (
    SELECT DISTINCT audit_id, commit_ts AS started_ts
    FROM ledger_changes WHERE change_type IN ('insert', 'update_postimage') AND run_status = 'RUNNING'
), ends AS (
    SELECT audit_id, commit_ts FROM ledger_changes
    WHERE change_type = 'delete' OR (change_type = 'update_postimage' AND run_status IS DISTINCT FROM 'RUNNING')
), attempts AS (
    SELECT *, (SELECT min(commit_ts) FROM ends e WHERE e.audit_id = s.audit_id AND commit_ts >= started_ts) AS ended_ts
    FROM starts s
)
SELECT * FROM attempts
WHERE epoch_us(coalesce(ended_ts, (SELECT max(commit_ts) FROM ledger_changes))) - epoch_us(started_ts) > 3600000000
