-- The value of each text that stands in a numeric field, as an integer and as a decimal.
SELECT text,
    CASE
        WHEN regexp_full_match(text, ' *[+-]?[0-9]+(\.0+)? *')
        THEN TRY_CAST(split_part(text, '.', 1) AS BIGINT)
    END AS as_integer,
    CASE
        WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(text AS DOUBLE))
        THEN TRY_CAST(text AS DOUBLE)
    END AS as_decimal
FROM (
    SELECT unnest([order_id, customer_id, product_id, quantity, unit_price_local]) AS text
    FROM order_feed
    UNION SELECT customer_id FROM customer_feed
    UNION SELECT unnest([product_id, supplier_id, unit_cost]) FROM drop_lines
)
