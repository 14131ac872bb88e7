SELECT customers.*,
    coalesce(total_orders, 0) AS total_orders,
    coalesce(lifetime_value_usd, 0) AS lifetime_value_usd,
    first_order_date,
    last_order_date,
    DATE '2026-03-31' - last_order_date AS days_since_last_order
FROM stg_customers AS customers
LEFT JOIN customer_order_stats USING (customer_id)
