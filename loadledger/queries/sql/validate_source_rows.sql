SELECT record_id, edf_job_run_item_id, stock_id, op, event_ts, quantity,
    CASE WHEN coalesce(edf_job_run_item_id, '') = '' THEN 'missing_item'
         WHEN length(edf_job_run_item_id) > 255 THEN 'long_item'
         WHEN stock_id IS NULL OR event_ts IS NULL THEN 'missing_key'
         WHEN coalesce(op, '') NOT IN ('I', 'U', 'D') THEN 'bad_op'
         WHEN quantity < 0 THEN 'negative_quantity' END AS reason
FROM source_records WHERE reason IS NOT NULL
