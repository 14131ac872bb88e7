SELECT count(*) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    round(sum(amount), 2) AS total_revenue,
    round(avg(amount), 2) AS avg_order_value,
    count(DISTINCT currency_code) AS currencies_used,
    count(DISTINCT store_key) AS stores
FROM order_revenue
