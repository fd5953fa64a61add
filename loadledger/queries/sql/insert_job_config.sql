SELECT * FROM job_config
UNION ALL
SELECT job_name, src_table1, target_table, chg_final, desc_text,
    TIMESTAMPTZ '2025-03-03 06:00:00+00', TIMESTAMPTZ '2025-03-03 06:00:00+00',
    CASE WHEN list_contains(named_columns, 'active_flag') THEN active_flag ELSE coalesce(active_flag, 'Y') END
FROM (SELECT DISTINCT * FROM config_inserts)
WHERE job_name IS NOT NULL AND target_table IS NOT NULL
