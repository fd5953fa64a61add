SELECT batch_no, count(*) AS total_items, count(*) FILTER (processed_flag = 'Y') AS processed,
    count(*) FILTER (processed_flag = 'N') AS pending, max(update_ts) AS last_update
FROM audit_ledger GROUP BY ALL ORDER BY batch_no NULLS FIRST
