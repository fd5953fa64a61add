SELECT edf_job_run_item_id, audit_id, count(*) OVER (PARTITION BY edf_job_run_item_id) AS registrations,
    CASE WHEN run_status = 'FAILED' OR error_count > 0 OR error_message != '' THEN 'failed'
         WHEN processed_flag = 'N' THEN 'pending'
         WHEN processed_flag = 'Y' AND run_status = 'SUCCESS' AND error_count = 0
             AND source_count IS NOT NULL AND target_count IS NOT NULL THEN 'passed'
         ELSE 'unproven' END AS verdict,
    source_count - target_count AS count_difference
FROM audit_ledger QUALIFY audit_id = max(audit_id) OVER (PARTITION BY edf_job_run_item_id)
