WITH appended AS (
    SELECT count(*) AS row_count, max(coalesce(updated_at, order_date)) AS new_mark
    FROM ingest_orders
    WHERE coalesce(updated_at, order_date)
        > ALL (SELECT last_loaded_at FROM etl_watermarks WHERE table_name = 'raw_orders')
)
SELECT table_name,
    last_loaded_at AS previous_mark,
    coalesce(new_mark, last_loaded_at) AS last_loaded_at,
    row_count AS rows_appended,
    row_count + (SELECT count(*) FROM raw_orders) AS table_rows
FROM etl_watermarks
FULL JOIN (SELECT 'raw_orders' AS table_name, * FROM appended) USING (table_name)
WHERE coalesce(new_mark, last_loaded_at) IS NOT NULL
