-- Every row of the change log, cleaned. Of an order's rows, the one with the lowest place wins.
SELECT order_id, customer_id, product_id, quantity, unit_price_local,
    upper(regexp_replace(currency_code, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'))
        AS currency_code,
    order_date,
    regexp_replace(store_key, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS store_key,
    coalesce(cdc_operation, 'I') AS cdc_operation,
    coalesce(updated_at, order_date) AS updated_at,
    pipeline_run_id,
    timezone('UTC', order_date)::DATE AS order_day,
    place
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        coalesce(updated_at, order_date) DESC,
        list_position(['D', 'U', 'I'], coalesce(cdc_operation, 'I')),
        customer_id DESC, product_id DESC, product_name DESC, category DESC, subcategory DESC,
        quantity DESC, unit_price_local DESC, currency_code DESC, store_key DESC, order_date DESC,
        updated_at DESC, cdc_operation DESC, pipeline_run_id DESC
    ) AS place
    FROM raw_orders
)
