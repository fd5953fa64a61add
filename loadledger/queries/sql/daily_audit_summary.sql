SELECT (create_ts AT TIME ZONE 'UTC')::DATE AS audit_date, processed_flag, run_status, count(*) AS record_count,
    sum(source_count)::BIGINT AS total_source_records,
    sum(target_count)::BIGINT AS total_target_records,
    sum(error_count)::BIGINT AS total_errors,
    min(job_start_time) AS earliest_start, max(job_end_time) AS latest_end
FROM audit_ledger GROUP BY ALL ORDER BY 1 DESC, 2 NULLS FIRST, 3 NULLS FIRST
