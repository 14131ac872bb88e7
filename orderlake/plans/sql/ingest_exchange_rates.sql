SELECT payload_id, currency_code, rate_to_usd, base_currency,
    strftime(rate_date, '%Y-%m-%d') AS rate_date,
    strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS fetched_at,
    'run-1' AS pipeline_run_id
FROM judged_rates
WHERE failed_fields = ''
