WITH queued AS (
    SELECT edf_job_run_item_id, min(batch_no) AS batch_no
    FROM audit_ledger WHERE processed_flag = 'N' AND batch_no IS NOT NULL GROUP BY ALL
), taken AS (
    SELECT * FROM source_records JOIN queued USING (edf_job_run_item_id)
), targets AS (
    SELECT target_table,
        if(count(*) = count(*) FILTER (chg_final = 'CHG'), 'overwrite', 'append') AS write_mode,
        CASE target_table
            WHEN 'final_target' THEN (SELECT count(*) FROM final_target)
            WHEN 'staging_target' THEN (SELECT count(*) FROM staging_target)
            ELSE 0
        END AS rows_before,
        (SELECT count(*) FROM taken) AS rows_written
    FROM job_config WHERE job_name = 'LOAD_STOCK' AND src_table1 = 'source_records' AND active_flag = 'Y'
    GROUP BY target_table
)
SELECT *, rows_written + if(write_mode = 'append', rows_before, 0) AS rows_after FROM targets
