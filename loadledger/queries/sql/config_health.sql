SELECT count(*) AS record_count, max(create_ts) AS latest_record FROM job_config
