SELECT country,
    count(DISTINCT customer_id) AS customers,
    round(coalesce(sum(amount), 0), 2) AS total_revenue
FROM dim_customers
LEFT JOIN order_revenue USING (customer_id)
GROUP BY country
ORDER BY total_revenue DESC, country
LIMIT 15
