SELECT currency_code, rate_to_usd AS latest_rate_to_usd, rate_date AS rate_as_of
FROM stg_exchange_rates
QUALIFY row_number() OVER (
    PARTITION BY currency_code ORDER BY rate_date DESC, fetched_at DESC, rate_to_usd DESC
) = 1
