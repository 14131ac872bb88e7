WITH arrived AS (
    SELECT changes.*,
        date_trunc('month', order_date)::DATE AS order_month,
        (order_month + INTERVAL 1 MONTH)::DATE AS closing_day,
        timezone('UTC', coalesce(start_time, updated_at))::DATE AS arrival_day
    FROM priced_order_changes AS changes
    LEFT JOIN load_runs ON run_id = pipeline_run_id
),
counted AS (
    SELECT * FROM arrived WHERE cdc_operation <> 'D' AND closing_day <= DATE '2026-03-31'
),
at_close AS (
    SELECT * FROM counted
    WHERE arrival_day <= closing_day AND NOT EXISTS (
        SELECT * FROM arrived AS rival
        WHERE rival.order_id = counted.order_id AND rival.place < counted.place
            AND rival.arrival_day <= counted.closing_day
    )
)
SELECT order_month,
    CASE
        WHEN at_close.place IS NULL THEN 'added'
        WHEN today.place IS NULL THEN 'removed'
        WHEN at_close.quantity IS DISTINCT FROM today.quantity
            OR at_close.unit_price_local IS DISTINCT FROM today.unit_price_local
            OR at_close.rate_to_usd IS DISTINCT FROM today.rate_to_usd THEN 'changed'
        ELSE 'unchanged'
    END AS effect,
    count(*) AS orders,
    coalesce(sum(at_close.total_amount_usd), 0) AS closed_revenue,
    coalesce(sum(today.total_amount_usd), 0) AS current_revenue
FROM at_close
FULL JOIN (SELECT * FROM counted WHERE place = 1) AS today USING (order_id, order_month)
GROUP BY ALL
