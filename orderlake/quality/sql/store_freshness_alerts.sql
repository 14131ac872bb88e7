SELECT store_key,
    count(*) AS active_days,
    max(day) AS last_order_day,
    DATE '2026-03-31' - max(day) AS days_silent,
    max(gap) AS longest_gap_days,
    days_silent > coalesce(longest_gap_days, 1) AS is_stale
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY store_key ORDER BY day) AS gap
    FROM (SELECT DISTINCT store_key, timezone('UTC', order_date)::DATE AS day FROM stg_orders)
    WHERE store_key IS NOT NULL AND day >= DATE '2023-01-01'
)
GROUP BY store_key
