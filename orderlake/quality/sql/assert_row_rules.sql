WITH cells AS (
    SELECT 'stg_orders' AS model, *
    FROM (SELECT order_id AS id, COLUMNS(*)::VARCHAR FROM stg_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        order_id, customer_id, product_id, quantity, unit_price_local, currency_code, order_date,
        store_key
    ))
    UNION ALL BY NAME
    SELECT 'fact_orders' AS model, *
    FROM (SELECT order_id AS id, COLUMNS(*)::VARCHAR FROM fact_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        order_id, customer_id, product_id, date_key, store_key, total_amount_usd
    ))
)
SELECT model, column_name,
    CASE
        WHEN value IS NULL THEN 'not_null'
        WHEN column_name IN ('quantity', 'unit_price_local') AND number <= 0 THEN 'positive'
        WHEN column_name = 'total_amount_usd' AND number < 0 THEN 'non_negative'
    END AS test,
    id AS order_id,
    number AS bad_value
FROM (SELECT *, TRY_CAST(value AS DOUBLE) AS number FROM cells)
WHERE test IS NOT NULL
