SELECT order_date AS order_day, round(sum(amount), 2) AS daily_revenue, count(*) AS daily_orders
FROM order_revenue
GROUP BY order_date
ORDER BY order_date
