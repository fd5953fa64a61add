WITH moments AS (
    SELECT edf_job_run_item_id, ingest_ts, count(*) AS n,
        epoch_us(ingest_ts) - epoch_us(lag(ingest_ts) OVER in_order) > 1800000000 AS follows_pause
    FROM source_records WHERE edf_job_run_item_id IS NOT NULL AND ingest_ts IS NOT NULL
    GROUP BY edf_job_run_item_id, ingest_ts
    WINDOW in_order AS (PARTITION BY edf_job_run_item_id ORDER BY ingest_ts)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY edf_job_run_item_id ORDER BY ingest_ts) AS delivery
    FROM moments
)
SELECT edf_job_run_item_id, min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts,
    sum(n)::BIGINT AS row_count
FROM numbered GROUP BY edf_job_run_item_id, delivery
