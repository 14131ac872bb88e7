SELECT store_key,
    round(sum(amount), 2) AS revenue,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers
FROM order_revenue
GROUP BY store_key
ORDER BY revenue DESC
