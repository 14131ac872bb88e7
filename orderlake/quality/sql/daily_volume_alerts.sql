WITH days AS (
    SELECT unnest(generate_series(min(order_date), DATE '2026-03-31', INTERVAL 1 DAY))::DATE
        AS order_day
    FROM fact_orders
    WHERE date_key IS NOT NULL
),
totals AS (
    SELECT order_day,
        count(order_id) AS orders,
        coalesce(sum(total_amount_usd), 0) AS revenue,
        (count(order_id) - count(customer_id)) / greatest(count(order_id), 1) AS null_customer_rate
    FROM days
    LEFT JOIN fact_orders ON order_date = order_day
    GROUP BY order_day
)
SELECT *,
    orders < 100 AS low_volume,
    null_customer_rate >= 0.01 AS null_alert,
    coalesce(baseline > 0 AND abs(revenue - baseline) > baseline / 2, false) AS revenue_alert
FROM (
    SELECT *, (
        SELECT avg(revenue) FROM totals
        WHERE order_day BETWEEN today.order_day - 7 AND today.order_day - 1
        HAVING count(*) = 7
    ) AS baseline
    FROM totals AS today
)
