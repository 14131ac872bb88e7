SELECT days.*, count(order_id) AS orders, round(coalesce(sum(amount), 0), 2) AS revenue
FROM dim_date AS days
LEFT JOIN order_revenue USING (date_key)
WHERE full_date <= DATE '2026-03-31'
GROUP BY ALL
