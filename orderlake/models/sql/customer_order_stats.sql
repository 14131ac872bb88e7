SELECT customer_id,
    count(DISTINCT order_id) AS total_orders,
    sum(total_amount_usd) AS lifetime_value_usd,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM fact_orders
GROUP BY customer_id
