SELECT model, key_value, count(*) AS occurrences
FROM (
    SELECT 'raw_orders' AS model, order_id AS key_value FROM raw_orders
    UNION ALL SELECT 'stg_orders', order_id FROM stg_orders
    UNION ALL SELECT 'raw_customers', customer_id FROM raw_customers
    UNION ALL SELECT 'stg_customers', customer_id FROM stg_customers
    UNION ALL SELECT 'stg_products', product_id FROM stg_products
    UNION ALL SELECT 'dim_products', product_id FROM dim_products
)
WHERE key_value IS NOT NULL
GROUP BY model, key_value
HAVING count(*) > 1
