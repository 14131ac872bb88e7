SELECT currency_code, rate_date, rate_to_usd AS quoted_rate
FROM stg_exchange_rates
QUALIFY row_number() OVER (
    PARTITION BY currency_code, rate_date ORDER BY fetched_at DESC, rate_to_usd DESC
) = 1
