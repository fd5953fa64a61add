SELECT error_message, count(*) AS occurrence_count, max(update_ts) AS last_occurrence
FROM audit_ledger WHERE error_count > 0 GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10
