WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (ORDER BY request_id) AS commit_version,
        row_number() OVER (PARTITION BY job_name, target_table ORDER BY request_id) AS turn,
        TIMESTAMPTZ '2025-03-03 06:00:00+00' AS commit_ts
    FROM (SELECT DISTINCT * FROM config_inserts WHERE job_name IS NOT NULL AND target_table IS NOT NULL)
), inserted AS (
    SELECT job_name, src_table1, target_table, chg_final, desc_text, commit_ts AS create_ts, commit_ts AS update_ts,
        if(active_flag IS NULL AND NOT list_contains(named_columns, 'active_flag'), 'Y', active_flag) AS active_flag,
        turn
    FROM requests ANTI JOIN job_config USING (job_name, target_table)
    WHERE turn = 1
), states AS (
    SELECT *, false AS is_update FROM (SELECT *, 0::BIGINT AS turn FROM job_config UNION ALL FROM inserted)
    UNION ALL
    SELECT s.job_name,
        if(list_contains(named_columns, 'src_table1'), r.src_table1, s.src_table1),
        s.target_table,
        if(list_contains(named_columns, 'chg_final'), r.chg_final, s.chg_final),
        if(list_contains(named_columns, 'desc_text'), r.desc_text, s.desc_text),
        s.create_ts,
        r.commit_ts,
        if(list_contains(named_columns, 'active_flag'), r.active_flag, s.active_flag),
        r.turn,
        true
    FROM states s JOIN requests r ON r.job_name = s.job_name AND r.target_table = s.target_table AND r.turn = s.turn + 1
), images AS (
    SELECT *, 'insert' AS change_type FROM inserted
    UNION ALL
    SELECT * EXCLUDE (is_update) REPLACE (turn + 1 AS turn), 'update_preimage' FROM states
    UNION ALL
    SELECT * EXCLUDE (is_update), 'update_postimage' FROM states WHERE is_update
)
SELECT i.* EXCLUDE (turn), commit_version, commit_ts, request_id
FROM images i JOIN requests r ON r.job_name = i.job_name AND r.target_table = i.target_table AND r.turn = i.turn
