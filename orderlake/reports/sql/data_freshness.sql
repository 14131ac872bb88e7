SELECT max(order_date) AS latest_order,
    min(order_date) AS earliest_order,
    count(DISTINCT pipeline_run_id) AS pipeline_runs,
    count(*) AS total_rows
FROM fact_orders
