SELECT count(*) AS record_count, sum(if(processed_flag = 'Y', 1, 0))::BIGINT AS processed_count,
    sum(if(processed_flag = 'N', 1, 0))::BIGINT AS pending_count, max(create_ts) AS latest_record
FROM audit_ledger
