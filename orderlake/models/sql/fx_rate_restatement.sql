SELECT order_id, facts.currency_code, order_date,
    total_amount_usd AS booked_usd,
    rate_date,
    rates.rate_to_usd,
    order_date - rate_date AS rate_age_days,
    quantity * unit_price_local * rates.rate_to_usd AS restated_usd
FROM fact_orders AS facts
LEFT JOIN stg_exchange_rates AS rates
    ON rates.currency_code = facts.currency_code
    AND rates.rate_to_usd > 0
    AND rate_date <= order_date
WHERE rate_is_stale
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY rate_date DESC, fetched_at DESC, rates.rate_to_usd DESC
) = 1
