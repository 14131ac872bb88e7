SELECT customer_id, name AS customer_name, city, country,
    coalesce(customer_segment, 'Unknown') AS segment,
    count(order_id) AS orders,
    round(coalesce(sum(amount), 0), 2) AS revenue
FROM dim_customers
LEFT JOIN order_revenue USING (customer_id)
GROUP BY ALL
ORDER BY revenue DESC
