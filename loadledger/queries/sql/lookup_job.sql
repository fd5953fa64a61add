SELECT job_name, src_table1, target_table, chg_final, desc_text
FROM job_config WHERE job_name = 'LOAD_STOCK' AND src_table1 = 'source_records' AND active_flag = 'Y'
