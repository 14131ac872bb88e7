SELECT *, raw_rows - staged_rows AS removed_rows
FROM (
    SELECT (SELECT count(*) FROM raw_orders) AS raw_rows,
        (SELECT count(*) FROM stg_orders) AS staged_rows,
        (SELECT count(*) FROM fact_orders) AS mart_rows,
        (SELECT count(*) FROM (SELECT 1 FROM fact_orders GROUP BY order_id HAVING count(*) > 1))
            AS duplicate_count
)
