SELECT sent.* EXCLUDE (received_at), failed_fields,
    'OrderContract' AS contract,
    'run-1' AS pipeline_run_id,
    TIMESTAMPTZ '2026-03-31 23:59:59+00' AS quarantined_at
FROM order_feed AS sent
JOIN validate_orders USING (record_id)
WHERE NOT is_valid
