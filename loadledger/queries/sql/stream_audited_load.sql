SELECT edf_job_run_item_id, count(*) AS source_count,
    count(*) FILTER (coalesce(quantity, 0) >= 0) AS target_count,
    count(*) FILTER (quantity < 0) AS error_count,
    (sum(amount) FILTER (coalesce(quantity, 0) >= 0))::DECIMAL(24, 2) AS total_amount,
    if(min(quantity) < 0, 'COMPLETED_WITH_ERRORS', 'SUCCESS') AS run_status
FROM source_records WHERE edf_job_run_item_id IS NOT NULL GROUP BY edf_job_run_item_id
