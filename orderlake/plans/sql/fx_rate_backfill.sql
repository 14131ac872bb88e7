WITH fetches AS (
    SELECT * FROM (FROM raw_exchange_rates UNION ALL BY NAME FROM ingest_exchange_rates)
    QUALIFY row_number() OVER (
        PARTITION BY currency_code, rate_date
        ORDER BY fetched_at DESC, rate_to_usd DESC, base_currency DESC, pipeline_run_id DESC
    ) = 1
),
enlarged_rates AS (
    SELECT upper(regexp_replace(currency_code, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS code,
        TRY_CAST(regexp_extract(rate_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
        rate_to_usd AS quoted_rate
    FROM fetches
    LEFT JOIN times_in_text ON text = fetched_at
    QUALIFY row_number() OVER (PARTITION BY code, day ORDER BY
        if(payload_id IS NULL, instant, TRY_CAST(fetched_at AS TIMESTAMPTZ)) DESC, rate_to_usd DESC
    ) = 1
)
SELECT order_id, currency_code, order_date,
    rate_is_stale AS was_stale, rate_to_usd AS old_rate, total_amount_usd AS old_amount_usd,
    quoted_rate IS NULL AS is_stale,
    coalesce(quoted_rate, 1) AS new_rate,
    quantity * unit_price_local * new_rate AS new_amount_usd
FROM fact_orders
LEFT JOIN enlarged_rates ON code = currency_code AND day = order_date
WHERE was_stale <> is_stale OR old_rate <> new_rate
