SELECT NOT EXISTS (SELECT 1 FROM staging_target) AS is_empty
