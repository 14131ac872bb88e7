SELECT DISTINCT order_id, customer_id, product_id, quantity, unit_price_local, currency_code,
    store_key, order_date,
    coalesce(updated_at, order_date) AS change_time,
    coalesce(cdc_operation, 'I') AS cdc_operation
FROM ingest_orders
