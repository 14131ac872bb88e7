WITH refreshes AS (
    SELECT *, max(as_of) FILTER (gates_passed) OVER (ORDER BY as_of) AS built_as_of
    FROM (
        SELECT as_of, bool_and(status = 'PASS' OR severity <> 'CRITICAL') AS gates_passed
        FROM gate_results
        WHERE as_of <= DATE '2026-03-31'
        GROUP BY as_of
    )
),
mart_rows AS (
    SELECT 'fact_orders' AS mart, order_date AS since FROM fact_orders
    UNION ALL SELECT 'dim_store', min(order_date) FROM fact_orders
    WHERE store_key IS NOT NULL GROUP BY store_key
    UNION ALL SELECT 'dim_customers', DATE '-infinity' FROM dim_customers
    UNION ALL SELECT 'dim_products', DATE '-infinity' FROM dim_products
    UNION ALL SELECT 'dim_date', DATE '-infinity' FROM dim_date
    UNION ALL SELECT 'dim_currency', DATE '-infinity' FROM dim_currency
),
fact_offences AS (
    SELECT column_name, test, order_id FROM assert_row_rules WHERE model = 'fact_orders'
    UNION ALL SELECT column_name, test, order_id FROM assert_relationships
    UNION ALL SELECT 'total_amount_usd', 'positive_revenue', order_id FROM fact_orders
    WHERE total_amount_usd < 0
)
SELECT as_of, name AS mart, gates_passed,
    (SELECT count(*) FROM mart_rows WHERE mart = name AND since <= built_as_of) AS row_count,
    CASE WHEN gates_passed THEN (
        SELECT count(DISTINCT (column_name, test))
        FROM fact_offences
        JOIN fact_orders USING (order_id)
        WHERE name = 'fact_orders' AND order_date <= as_of
    ) END AS failed_assertions
FROM refreshes, unnest(
    ['fact_orders', 'dim_customers', 'dim_products', 'dim_date', 'dim_currency', 'dim_store']
) AS marts(name)
