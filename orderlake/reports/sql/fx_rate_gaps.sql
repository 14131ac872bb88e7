SELECT currency_code,
    min(order_date) AS first_day,
    max(order_date) AS last_day,
    count(DISTINCT order_date) AS order_days,
    count(*) AS orders,
    sum(quantity * unit_price_local) AS amount_local
FROM (
    SELECT *, max(order_date) FILTER (NOT rate_is_stale)
        OVER (PARTITION BY currency_code ORDER BY order_date) AS last_rated_day
    FROM fact_orders
)
WHERE rate_is_stale AND currency_code IS NOT NULL
GROUP BY currency_code, last_rated_day
