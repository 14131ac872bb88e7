SELECT order_id, changes.currency_code, order_date, unit_price_local,
    unit_price_local * coalesce(quoted_rate, 1) AS amount_usd
FROM raw_orders AS changes
LEFT JOIN daily_rates AS rates
    ON rates.currency_code = changes.currency_code
    AND rate_date = timezone('UTC', order_date)::DATE
