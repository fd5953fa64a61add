WITH targets AS (
    SELECT target_table, bool_and(chg_final IS NOT DISTINCT FROM 'CHG') AS is_staging
    FROM job_config
    WHERE job_name = 'LOAD_STOCK' AND src_table1 = 'source_records' AND active_flag = 'Y'
    GROUP BY ALL
), ledgers AS (
    SELECT target_table, edf_job_run_item_id, processed_flag, batch_no
    FROM targets, audit_ledger WHERE target_table = 'final_target'
), stored AS (
    SELECT 'final_target' AS target_table, edf_job_run_item_id, batch_no FROM final_target
    UNION ALL
    SELECT 'staging_target', edf_job_run_item_id, batch_no FROM staging_target
), sourced AS (
    SELECT edf_job_run_item_id, count(*) AS row_count, bool_or(quantity < 0) AS is_bad
    FROM source_records WHERE edf_job_run_item_id IS NOT NULL GROUP BY ALL
), items AS (
    SELECT target_table, edf_job_run_item_id, min(batch_no) AS batch_no
    FROM ledgers WHERE processed_flag = 'N' GROUP BY ALL
    UNION ALL
    SELECT target_table, edf_job_run_item_id, NULL
    FROM (FROM targets, sourced) ANTI JOIN ledgers USING (target_table, edf_job_run_item_id)
), used AS (
    SELECT target_table, max(batch_no) AS last_batch FROM (FROM ledgers UNION ALL BY NAME FROM stored) GROUP BY ALL
), planned AS (
    SELECT target_table, edf_job_run_item_id, coalesce(row_count, 0) AS source_count, is_bad, coalesce(
        batch_no,
        coalesce(last_batch, 0) + 1
            + (row_number() OVER (PARTITION BY target_table, batch_no ORDER BY edf_job_run_item_id) - 1) // 100
    ) AS batch_no
    FROM items LEFT JOIN used USING (target_table) LEFT JOIN sourced USING (edf_job_run_item_id)
), judged AS (
    SELECT *, coalesce(bool_or(is_bad) OVER (PARTITION BY target_table, batch_no), false) AS failed FROM planned
), earlier AS (
    SELECT target_table, edf_job_run_item_id, count(*) AS row_count
    FROM stored JOIN targets USING (target_table) WHERE NOT is_staging GROUP BY ALL
)
SELECT target_table, edf_job_run_item_id, batch_no, if(failed, 'N', 'Y') AS processed_flag, source_count,
    if(failed OR source_count = 0, coalesce(row_count, 0), source_count) AS target_count
FROM judged LEFT JOIN earlier USING (target_table, edf_job_run_item_id)
