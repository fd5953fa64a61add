SELECT * FROM staging_target WHERE processed_flag IS DISTINCT FROM 'Y'
