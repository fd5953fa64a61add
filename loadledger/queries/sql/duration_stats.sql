SELECT avg(duration) AS avg_seconds, min(duration) AS min_seconds, max(duration) AS max_seconds
FROM (SELECT (epoch_us(job_end_time) - epoch_us(job_start_time)) // 1000000 AS duration FROM audit_ledger)
