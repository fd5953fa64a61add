SELECT run_status, count(*) AS record_count,
    sum(source_count)::BIGINT AS total_source_records,
    sum(target_count)::BIGINT AS total_target_records,
    sum(error_count)::BIGINT AS total_errors,
    count(*) FILTER (update_ts >= TIMESTAMPTZ '2025-03-03 05:59:00+00') AS last_minute_count
FROM audit_ledger WHERE processed_flag = 'Y' AND update_ts >= TIMESTAMPTZ '2025-03-03 05:00:00+00'
GROUP BY ALL
