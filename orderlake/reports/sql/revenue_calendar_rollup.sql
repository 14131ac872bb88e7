SELECT
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
    END AS period,
    year, quarter, month, label AS category,
    count(*) AS orders,
    count(DISTINCT customer_id) AS buyers,
    sum(quantity)::BIGINT AS units,
    round(sum(total_amount_usd), 2) AS revenue
FROM (
    SELECT *, coalesce(category, 'Uncategorized') AS label
    FROM fact_orders
    JOIN dim_date USING (date_key)
    LEFT JOIN dim_products USING (product_id)
)
GROUP BY ROLLUP (year, quarter, month), ROLLUP (label)
HAVING count(*) > 0
