SELECT coalesce(old.order_id, new.order_id) AS order_id,
    CASE
        WHEN old.order_id IS NULL THEN 'insert'
        WHEN new.order_id IS NULL THEN 'delete'
        ELSE 'update'
    END AS action,
    old.order_date AS stored_day,
    new.order_date AS correct_day,
    old.total_amount_usd AS stored_amount,
    new.total_amount_usd AS correct_amount
FROM (SELECT * FROM fact_orders_incremental EXCEPT SELECT * FROM fact_orders) AS old
FULL JOIN (SELECT * FROM fact_orders EXCEPT SELECT * FROM fact_orders_incremental) AS new
    ON old.order_id = new.order_id
