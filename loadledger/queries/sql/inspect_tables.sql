WITH nulls AS (
    SELECT 'job_config' AS table_name, (SELECT count(*) FROM job_config) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM job_config) ON COLUMNS(*))
    UNION ALL
    SELECT 'audit_ledger' AS table_name, (SELECT count(*) FROM audit_ledger) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM audit_ledger) ON COLUMNS(*))
    UNION ALL
    SELECT 'source_records' AS table_name, (SELECT count(*) FROM source_records) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM source_records) ON COLUMNS(*))
    UNION ALL
    SELECT 'final_target' AS table_name, (SELECT count(*) FROM final_target) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM final_target) ON COLUMNS(*))
    UNION ALL
    SELECT 'staging_target' AS table_name, (SELECT count(*) FROM staging_target) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM staging_target) ON COLUMNS(*))
)
SELECT n.table_name, true AS table_exists, ordinal_position::INTEGER AS column_position, column_name,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        WHEN 'VARCHAR[]' THEN 'array<string>'
        WHEN 'STRUCT(channel VARCHAR, station INTEGER)' THEN 'struct<channel:string,station:int>'
        ELSE lower(data_type)
    END AS data_type,
    row_count, n.value AS null_count
FROM nulls n JOIN information_schema.columns c ON c.table_name = n.table_name AND c.column_name = n.name
UNION ALL
SELECT 'absent_table', false, NULL, NULL, NULL, NULL, NULL
