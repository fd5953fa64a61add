SELECT DISTINCT * FROM batch_results WHERE NOT success ORDER BY run_id, batch_no
