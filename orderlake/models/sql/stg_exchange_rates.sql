SELECT
    upper(regexp_replace(currency_code, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'))
        AS currency_code,
    rate_to_usd,
    upper(regexp_replace(base_currency, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'))
        AS base_currency,
    TRY_CAST(regexp_extract(rate_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS rate_date,
    instant AS fetched_at,
    pipeline_run_id
FROM (
    SELECT * FROM raw_exchange_rates
    QUALIFY row_number() OVER (
        PARTITION BY currency_code, rate_date
        ORDER BY fetched_at DESC, rate_to_usd DESC, base_currency DESC, pipeline_run_id DESC
    ) = 1
)
LEFT JOIN times_in_text ON text = fetched_at
