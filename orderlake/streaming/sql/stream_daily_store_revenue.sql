SELECT order_date AS order_day, store_key, count(*) AS orders, sum(total_amount_usd) AS revenue
FROM fact_orders
GROUP BY order_date, store_key
