SELECT edf_job_run_item_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM source_records WHERE edf_job_run_item_id IS NOT NULL
GROUP BY edf_job_run_item_id QUALIFY estimated_rows * 100 >= total_rows
