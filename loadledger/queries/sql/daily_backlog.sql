WITH dated AS (
    SELECT processed_flag, (coalesce(create_ts, job_start_time, update_ts) AT TIME ZONE 'UTC')::DATE AS opens,
        (job_end_time AT TIME ZONE 'UTC')::DATE AS ends
    FROM audit_ledger WHERE processed_flag = 'N' OR (processed_flag = 'Y' AND job_end_time IS NOT NULL)
), spans AS (
    SELECT opens, if(processed_flag = 'Y', greatest(opens, ends), NULL) AS closes FROM dated WHERE opens IS NOT NULL
)
SELECT backlog_date,
    (SELECT count(*) FROM spans WHERE opens = backlog_date) AS opened,
    (SELECT count(*) FROM spans WHERE closes = backlog_date) AS closed,
    (SELECT count(*) FROM spans WHERE opens <= backlog_date AND coalesce(closes > backlog_date, true)) AS backlog
FROM (SELECT DATE '2025-01-06' + range::INTEGER AS backlog_date FROM range(57))
