SELECT record_id,
    if(failed_fields = '', 'bronze', 'quarantine') AS zone,
    timezone('UTC', received_at)::DATE AS load_day,
    if(failed_fields = '', order_id, NULL) AS order_id,
    if(failed_fields = '', order_date, NULL) AS order_date,
    failed_fields
FROM judged_orders
