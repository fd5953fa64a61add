WITH changes AS (
    SELECT DISTINCT * FROM ledger_changes
), counted AS (
    SELECT a.processed_flag AS from_flag, a.run_status AS from_status,
        b.processed_flag AS to_flag, b.run_status AS to_status,
        count(*) AS update_count, count(DISTINCT b.edf_job_run_item_id) AS item_count
    FROM changes a JOIN changes b USING (audit_id, commit_version)
    WHERE a.change_type = 'update_preimage' AND b.change_type = 'update_postimage'
    GROUP BY ALL
)
SELECT *, (
    (from_flag = 'N' AND coalesce(from_status, 'FAILED') = 'FAILED' AND to_flag = 'N' AND to_status = 'RUNNING')
    OR (from_flag = 'N' AND from_status = 'RUNNING' AND to_flag = 'N' AND to_status = 'FAILED')
    OR (from_flag = 'N' AND from_status IN ('RUNNING', 'FAILED')
        AND to_flag = 'Y' AND to_status IN ('SUCCESS', 'FAILED', 'COMPLETED_WITH_ERRORS'))
    OR (from_flag = 'Y' AND to_flag = 'N')
) IS TRUE AS documented
FROM counted
