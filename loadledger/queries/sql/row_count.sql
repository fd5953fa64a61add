SELECT count(*) AS record_count FROM staging_target
