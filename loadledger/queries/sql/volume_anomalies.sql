WITH counts AS (
    SELECT depot, (ingest_ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n
    FROM source_records WHERE ingest_ts IS NOT NULL GROUP BY ALL
), days AS (
    SELECT depot, DATE '2025-02-03' + unnest(range(28))::INTEGER AS ingest_date FROM (SELECT DISTINCT depot FROM counts)
), rated AS (
    SELECT d.depot, ingest_date, max(coalesce(n, 0)) FILTER (back = 0) AS row_count,
        median(coalesce(n, 0)) FILTER (back > 0) AS usual_count
    FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS back FROM days) d
    LEFT JOIN counts c ON c.depot IS NOT DISTINCT FROM d.depot AND c.day = ingest_date - back
    GROUP BY ALL
)
SELECT *,
    CASE WHEN row_count > 2 * usual_count THEN 'high' WHEN 2 * row_count < usual_count THEN 'low' ELSE 'normal' END
        AS finding
FROM rated
