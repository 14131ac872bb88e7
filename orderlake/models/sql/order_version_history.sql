SELECT order_id,
    row_number() OVER in_time AS version_no,
    updated_at AS valid_from,
    lead(updated_at) OVER in_time AS valid_to,
    cdc_operation, customer_id, product_id, quantity, unit_price_local, order_date,
    lead(updated_at) OVER in_time IS NULL AND cdc_operation <> 'D' AS is_current
FROM (
    SELECT * FROM ranked_order_changes
    WHERE updated_at IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY order_id, updated_at)
)
WINDOW in_time AS (PARTITION BY order_id ORDER BY updated_at)
