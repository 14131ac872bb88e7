SELECT * EXCLUDE (cdc_operation, updated_at, place)
FROM priced_order_changes
WHERE place = 1 AND cdc_operation <> 'D' AND order_date <= DATE '2026-03-31'
