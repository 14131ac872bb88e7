SELECT * EXCLUDE (order_day, place)
FROM ranked_order_changes
WHERE place = 1 AND cdc_operation <> 'D' AND order_day <= DATE '2026-03-31'
