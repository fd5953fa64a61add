WITH daily AS (
    SELECT notebook_name, (job_start_time AT TIME ZONE 'UTC')::DATE AS run_date, count(*) AS started_rows,
        count(*) FILTER (run_status = 'FAILED' OR error_count > 0) AS failed_rows
    FROM audit_ledger WHERE job_start_time IS NOT NULL GROUP BY ALL
)
SELECT *, failed_rows / started_rows AS failure_rate,
    (
        SELECT sum(failed_rows) / sum(started_rows) FROM daily w
        WHERE w.notebook_name IS NOT DISTINCT FROM d.notebook_name AND d.run_date - w.run_date BETWEEN 0 AND 6
    ) AS failure_rate_7d
FROM daily d
