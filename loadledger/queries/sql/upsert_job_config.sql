WITH kept AS (
    SELECT * FROM job_config
    QUALIFY row_number() OVER (
        PARTITION BY job_name, target_table
        ORDER BY update_ts DESC, create_ts DESC, active_flag DESC, chg_final DESC, src_table1 DESC, desc_text DESC
    ) = 1
), wanted AS (
    SELECT *, TIMESTAMPTZ '2025-03-03 06:00:00+00' AS run_ts
    FROM config_inserts WHERE job_name IS NOT NULL AND target_table IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_name, target_table ORDER BY request_id DESC) = 1
)
SELECT * FROM kept ANTI JOIN wanted USING (job_name, target_table)
UNION ALL
SELECT job_name,
    if(list_contains(named_columns, 'src_table1'), w.src_table1, k.src_table1),
    target_table,
    if(list_contains(named_columns, 'chg_final'), w.chg_final, k.chg_final),
    if(list_contains(named_columns, 'desc_text'), w.desc_text, k.desc_text),
    k.create_ts, run_ts,
    if(list_contains(named_columns, 'active_flag'), w.active_flag, k.active_flag)
FROM kept k JOIN wanted w USING (job_name, target_table)
UNION ALL
SELECT job_name, src_table1, target_table, chg_final, desc_text, run_ts, run_ts,
    if(list_contains(named_columns, 'active_flag'), active_flag, coalesce(active_flag, 'Y'))
FROM wanted ANTI JOIN kept USING (job_name, target_table)
