WITH arrivals AS (
    SELECT order_id, min(start_time) AS arrived_at
    FROM raw_orders
    JOIN load_runs ON run_id = pipeline_run_id
    GROUP BY order_id
),
lags AS (
    SELECT timezone('UTC', arrived_at)::DATE - timezone('UTC', order_date)::DATE AS lag_days,
        count(*) AS orders
    FROM stg_orders
    LEFT JOIN arrivals USING (order_id)
    GROUP BY lag_days
)
SELECT *,
    (SELECT sum(orders) FROM lags WHERE lag_days <= this.lag_days)
        / (SELECT sum(orders) FROM lags WHERE lag_days IS NOT NULL) AS cumulative_share
FROM lags AS this
