WITH first_load AS (
    SELECT * EXCLUDE (cdc_operation, updated_at, place)
    FROM priced_order_changes
    WHERE updated_at <= TIMESTAMPTZ '2026-03-24 06:00:00+00'
    QUALIFY place = min(place) OVER (PARTITION BY order_id)
        AND cdc_operation <> 'D' AND order_date <= DATE '2026-03-24'
),
second_load AS (
    SELECT * FROM fact_orders
    WHERE coalesce(order_date > (SELECT max(order_date) FROM first_load), true)
)
SELECT * FROM second_load
UNION ALL
SELECT * FROM first_load ANTI JOIN second_load USING (order_id)
