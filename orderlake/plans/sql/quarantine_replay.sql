WITH corrected AS (
    SELECT record_id, order_id, order_date, failed_fields AS failed_before,
        upper(regexp_replace(currency_code, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS code
    FROM judged_orders
    WHERE failed_fields <> ''
),
judged_again AS (
    SELECT *, coalesce(array_to_string(list_filter(
        string_split(failed_before, ','),
        lambda field: NOT coalesce(CASE field
            WHEN 'currency_code' THEN regexp_full_match(code, '[A-Z]{3}')
            WHEN 'order_date' THEN order_date <= TIMESTAMPTZ '2026-04-07 23:59:59+00'
        END, false)
    ), ','), '') AS failed_after
    FROM corrected
)
SELECT record_id, failed_before, failed_after,
    failed_after = '' AS released,
    if(released, order_id, NULL) AS order_id,
    if(released, order_date, NULL) AS order_date,
    if(released, code, NULL) AS currency_code
FROM judged_again
