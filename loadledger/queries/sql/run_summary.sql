SELECT run_id, count(*) AS total_batches, count(*) FILTER (success) AS successful_batches,
    count(*) FILTER (NOT success) AS failed_batches, sum(item_count)::BIGINT AS total_items,
    if(bool_and(success), 'SUCCESS', 'PARTIAL_SUCCESS') AS status
FROM (SELECT DISTINCT * FROM batch_results) GROUP BY run_id
