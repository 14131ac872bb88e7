SELECT supplier_id,
    count(DISTINCT product_id) AS products,
    count(*) AS orders,
    sum(total_amount_usd) AS revenue,
    sum(quantity * unit_cost) AS cost,
    revenue - cost AS margin,
    CASE WHEN revenue >= 0.005 THEN margin / revenue END AS margin_rate
FROM fact_orders
JOIN dim_products USING (product_id)
WHERE unit_cost IS NOT NULL AND total_amount_usd IS NOT NULL AND NOT rate_is_stale
GROUP BY supplier_id
