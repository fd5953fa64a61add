SELECT processed_flag, run_status, count(*) AS record_count,
    sum(source_count)::BIGINT AS total_source, sum(target_count)::BIGINT AS total_target
FROM audit_ledger GROUP BY ALL
