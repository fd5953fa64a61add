WITH headlines AS (
    SELECT *, translate(
        split_part(error_message, chr(10), 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS headline
    FROM audit_ledger WHERE error_message IS NOT NULL
)
SELECT trim(regexp_replace(regexp_replace(headline, '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ') AS signature,
    count(*) AS occurrence_count, count(DISTINCT error_message) AS message_count,
    count(DISTINCT edf_job_run_item_id) AS item_count, max(update_ts) AS last_occurrence
FROM headlines GROUP BY ALL
