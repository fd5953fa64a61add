WITH weighted AS (
    SELECT *, 1 AS weight FROM ledger_backup
    UNION ALL BY NAME
    SELECT DISTINCT *, if(change_type IN ('insert', 'update_postimage'), 1, -1) AS weight
    FROM ledger_changes WHERE change_type IN ('insert', 'update_postimage', 'delete', 'update_preimage')
)
SELECT (create_ts AT TIME ZONE 'UTC')::DATE AS audit_date, processed_flag, run_status,
    sum(weight)::BIGINT AS record_count,
    sum(weight * coalesce(source_count, 0))::BIGINT AS total_source_records,
    sum(weight * coalesce(target_count, 0))::BIGINT AS total_target_records,
    sum(weight * coalesce(error_count, 0))::BIGINT AS total_errors
FROM weighted GROUP BY ALL HAVING sum(weight) != 0
