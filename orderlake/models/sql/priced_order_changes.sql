-- The fact row that each row of the change log would give if it won.
SELECT order_id, customer_id, store_key, product_id,
    CASE
        WHEN order_day BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
        THEN strftime(order_day, '%Y%m%d')::BIGINT
    END AS date_key,
    changes.currency_code, quantity, unit_price_local,
    coalesce(quoted_rate, 1) AS rate_to_usd,
    unit_price_local * coalesce(quoted_rate, 1) AS unit_price_usd,
    quantity * unit_price_local * coalesce(quoted_rate, 1) AS total_amount_usd,
    quoted_rate IS NULL AS rate_is_stale,
    order_day AS order_date,
    pipeline_run_id, cdc_operation, updated_at, place
FROM ranked_order_changes AS changes
LEFT JOIN daily_rates AS rates
    ON rates.currency_code = changes.currency_code AND rate_date = order_day
