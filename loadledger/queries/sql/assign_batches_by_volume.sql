WITH sizes AS (
    SELECT edf_job_run_item_id,
        (SELECT count(*) FROM source_records r WHERE r.edf_job_run_item_id = i.edf_job_run_item_id) AS source_count
    FROM (SELECT DISTINCT edf_job_run_item_id FROM audit_ledger WHERE processed_flag = 'N') i
), placed AS (
    SELECT *, (sum(source_count) OVER (ORDER BY edf_job_run_item_id) - source_count)::BIGINT AS rows_before FROM sizes
)
SELECT *, dense_rank() OVER (ORDER BY rows_before // 500) AS planned_batch FROM placed
