SELECT DISTINCT edf_job_run_item_id FROM source_records
