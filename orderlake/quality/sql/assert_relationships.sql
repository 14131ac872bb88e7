SELECT 'relationships' AS test, 'customer_id' AS column_name, order_id,
    customer_id::VARCHAR AS key_value
FROM fact_orders ANTI JOIN dim_customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'relationships', 'product_id', order_id, product_id::VARCHAR
FROM fact_orders ANTI JOIN dim_products USING (product_id)
WHERE product_id IS NOT NULL
UNION ALL
SELECT 'relationships', 'date_key', order_id, date_key::VARCHAR
FROM fact_orders ANTI JOIN dim_date USING (date_key)
WHERE date_key IS NOT NULL
UNION ALL
SELECT 'relationships', 'store_key', order_id, store_key
FROM fact_orders ANTI JOIN stg_orders USING (store_key)
WHERE store_key IS NOT NULL
UNION ALL
SELECT 'no_orphan_orders', 'customer_id', order_id, customer_id::VARCHAR
FROM fact_orders ANTI JOIN dim_customers USING (customer_id)
