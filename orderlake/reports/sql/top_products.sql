SELECT product_name,
    coalesce(category, 'Uncategorized') AS category,
    round(sum(amount), 2) AS revenue,
    sum(quantity)::BIGINT AS units_sold
FROM order_revenue
JOIN dim_products USING (product_id)
GROUP BY 1, 2
ORDER BY revenue DESC, 1, 2
LIMIT 10
