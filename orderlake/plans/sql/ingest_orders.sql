SELECT * EXCLUDE (received_at, failed_fields), 'run-1' AS pipeline_run_id
FROM judged_orders
WHERE failed_fields = ''
