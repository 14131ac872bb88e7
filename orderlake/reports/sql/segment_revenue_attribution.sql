SELECT date_trunc('month', facts.order_date)::DATE AS order_month,
    coalesce(earlier.customer_segment, 'Unknown') AS segment_then,
    coalesce(latest.customer_segment, 'Unknown') AS segment_now,
    count(*) AS orders,
    count(DISTINCT facts.customer_id) AS customers,
    sum(total_amount_usd) AS revenue
FROM fact_orders AS facts
JOIN stg_orders AS staged USING (order_id)
LEFT JOIN customer_segment_history AS earlier
    ON earlier.customer_id = facts.customer_id AND earlier.valid_from <= staged.order_date
    AND coalesce(earlier.valid_to, TIMESTAMPTZ 'infinity') > staged.order_date
LEFT JOIN (SELECT * FROM customer_segment_history WHERE is_current) AS latest
    ON latest.customer_id = facts.customer_id
GROUP BY ALL
