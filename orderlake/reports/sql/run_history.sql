SELECT pipeline_run_id,
    left(pipeline_run_id, 8) AS run_short,
    count(*) AS records,
    min(order_date) AS earliest_order,
    max(order_date) AS latest_order
FROM fact_orders
GROUP BY pipeline_run_id
ORDER BY earliest_order
