WITH raw_rows AS (
    SELECT pipeline_run_id AS run_id, 'order' AS kind FROM raw_orders
    UNION ALL SELECT pipeline_run_id, 'customer' FROM raw_customers
    UNION ALL SELECT pipeline_run_id, 'rate' FROM raw_exchange_rates
    UNION ALL SELECT pipeline_run_id, 'catalog' FROM raw_supplier_catalog
)
SELECT run_id,
    coalesce(status, 'UNLOGGED') AS status,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
    count(*) FILTER (kind = 'order') AS order_rows,
    count(*) FILTER (kind = 'customer') AS customer_rows,
    count(*) FILTER (kind = 'rate') AS rate_rows,
    count(*) FILTER (kind = 'catalog') AS catalog_rows,
    status IS DISTINCT FROM 'SUCCESS' AND count(kind) > 0 AS needs_review
FROM load_runs
FULL JOIN raw_rows USING (run_id)
GROUP BY run_id, status, start_time, end_time
