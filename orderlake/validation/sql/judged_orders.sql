-- Each order record with its typed values and the names of its failing fields.
SELECT *, concat_ws(',',
    if(regexp_full_match(currency_code, '[A-Z]{3}'), NULL, 'currency_code'),
    if(customer_id > 0, NULL, 'customer_id'),
    if(order_date <= TIMESTAMPTZ '2026-03-31 23:59:59+00', NULL, 'order_date'),
    if(order_id > 0, NULL, 'order_id'),
    if(product_id > 0, NULL, 'product_id'),
    if(quantity > 0, NULL, 'quantity'),
    if(store_key IS NOT NULL, NULL, 'store_key'),
    if(unit_price_local > 0, NULL, 'unit_price_local')
) AS failed_fields
FROM (
    SELECT sent.* EXCLUDE (till_note) REPLACE (
        (SELECT as_integer FROM numbers_in_text WHERE text = sent.order_id) AS order_id,
        (SELECT as_integer FROM numbers_in_text WHERE text = sent.customer_id) AS customer_id,
        (SELECT as_integer FROM numbers_in_text WHERE text = sent.product_id) AS product_id,
        (SELECT as_integer FROM numbers_in_text WHERE text = sent.quantity) AS quantity,
        (SELECT as_decimal FROM numbers_in_text WHERE text = sent.unit_price_local)
            AS unit_price_local,
        (SELECT instant FROM times_in_text WHERE text = sent.order_date) AS order_date,
        (SELECT instant FROM times_in_text WHERE text = sent.updated_at) AS updated_at
    )
    FROM order_feed AS sent
)
