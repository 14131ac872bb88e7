SELECT * EXCLUDE (received_at, failed_fields),
    if(received_at < TIMESTAMPTZ '2026-03-18 00:00:00+00', 'run-1', 'run-2') AS pipeline_run_id,
    if(pipeline_run_id = 'run-1', 'parquet', 'jsonl') AS file_format
FROM judged_orders
WHERE failed_fields = ''
