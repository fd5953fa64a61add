SELECT * FROM job_config WHERE job_name = 'LOAD_STOCK'
