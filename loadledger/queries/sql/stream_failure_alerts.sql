SELECT date_trunc('hour', commit_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, notebook_name,
    count(*) AS failure_count, count(DISTINCT edf_job_run_item_id) AS item_count,
    min(commit_ts) AS first_failure_ts, max(commit_ts) AS last_failure_ts
FROM (SELECT DISTINCT * FROM ledger_changes)
WHERE change_type IN ('insert', 'update_postimage') AND processed_flag = 'N' AND run_status = 'FAILED'
GROUP BY ALL
