-- The four gates for each day around the end of the export.
WITH measures AS (
    SELECT day::DATE AS as_of,
        count(order_id) AS orders,
        coalesce(avg((customer_id IS NULL)::INTEGER) FILTER (order_id IS NOT NULL), 0) AS null_rate,
        coalesce(sum(unit_price_local * quantity), 0) AS takings,
        count(order_id) - count(DISTINCT order_id) AS repeats
    FROM generate_series(DATE '2026-03-29', DATE '2026-04-01', INTERVAL 1 DAY) AS days(day)
    LEFT JOIN ranked_order_changes ON order_day = day AND place = 1 AND cdc_operation <> 'D'
    GROUP BY day
)
SELECT as_of, check_name, severity, result::DOUBLE AS result, if(passed, 'PASS', 'FAIL') AS status
FROM measures, LATERAL (VALUES
    ('orders_not_empty', 'CRITICAL', orders, orders > 0),
    ('null_customer_rate_below_threshold', 'CRITICAL', null_rate, null_rate < 0.01),
    ('revenue_sanity_check', 'CRITICAL', takings, takings > 0 AND NOT isnan(takings)),
    ('duplicate_order_ids', 'WARNING', repeats, repeats = 0)
) AS checks(check_name, severity, result, passed)
