WITH runs AS (
    SELECT *, (epoch_us(job_end_time) - epoch_us(job_start_time)) // 1000000 AS duration
    FROM audit_ledger WHERE job_end_time > job_start_time
), moves AS (
    SELECT notebook_name, job_start_time AS moment, 1 AS change FROM runs
    UNION ALL
    SELECT notebook_name, job_end_time, -1 FROM runs
), swept AS (
    SELECT notebook_name, sum(change) OVER (PARTITION BY notebook_name ORDER BY moment) AS busy FROM moves
)
SELECT notebook_name, count(*) AS run_count,
    list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds,
    list(duration ORDER BY duration)[(95 * count(*) + 99) // 100] AS p95_seconds,
    sum(source_count) / nullif(sum(duration) FILTER (source_count IS NOT NULL), 0) AS rows_per_second,
    (SELECT max(busy)::BIGINT FROM swept s WHERE s.notebook_name IS NOT DISTINCT FROM r.notebook_name) AS peak_parallel
FROM runs r GROUP BY notebook_name
