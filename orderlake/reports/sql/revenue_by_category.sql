SELECT coalesce(category, 'Uncategorized') AS category,
    round(sum(amount), 2) AS revenue,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS unique_buyers
FROM order_revenue
JOIN dim_products USING (product_id)
GROUP BY 1
ORDER BY revenue DESC
