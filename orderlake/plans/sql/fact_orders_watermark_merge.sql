WITH changes AS (
    SELECT *, coalesce(
        updated_at <= (SELECT last_loaded_at FROM etl_watermarks WHERE table_name = 'fact_orders'),
        false
    ) AS was_loaded
    FROM priced_order_changes
),
both_loads AS (
    SELECT * FROM changes
    QUALIFY place = min(place) OVER (PARTITION BY order_id, was_loaded)
        AND cdc_operation <> 'D' AND order_date <= DATE '2026-03-31'
)
SELECT * EXCLUDE (cdc_operation, updated_at, place, was_loaded)
FROM both_loads
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY was_loaded) = 1
