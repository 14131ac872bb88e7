SELECT customer_id,
    coalesce(name, 'Customer #' || customer_id) AS customer_name,
    round(sum(amount), 2) AS lifetime_revenue,
    count(*) AS total_orders
FROM dim_customers
JOIN order_revenue USING (customer_id)
GROUP BY customer_id, name
ORDER BY lifetime_revenue DESC, customer_id
LIMIT 10
