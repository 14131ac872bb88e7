SELECT pipeline_run_id,
    count(*) AS raw_rows,
    count(*) FILTER (survives AND order_day <= DATE '2026-03-31') AS staged,
    count(*) FILTER (place = 1 AND NOT survives) AS deleted,
    count(*) FILTER (survives AND order_day IS NULL) AS undated,
    count(*) FILTER (survives AND order_day > DATE '2026-03-31') AS future,
    count(*) FILTER (place > 1) AS superseded
FROM (SELECT *, place = 1 AND cdc_operation <> 'D' AS survives FROM ranked_order_changes)
GROUP BY pipeline_run_id
