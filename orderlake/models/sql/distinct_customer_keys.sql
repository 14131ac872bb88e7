SELECT DISTINCT pipeline_run_id, customer_id FROM raw_orders WHERE customer_id IS NOT NULL
