SELECT edf_job_run_item_id, record_id, load_ts, ingest_ts, batch_no, quantity, amount,
    count(*) OVER (PARTITION BY edf_job_run_item_id, record_id) - 1 AS removed_rows
FROM final_target
QUALIFY row_number() OVER (
    PARTITION BY edf_job_run_item_id, record_id
    ORDER BY load_ts DESC, ingest_ts DESC, batch_no DESC, quantity DESC, amount DESC
) = 1
