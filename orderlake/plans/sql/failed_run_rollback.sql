WITH rolled_back AS (
    SELECT * FROM ranked_order_changes
    WHERE pipeline_run_id NOT IN (SELECT run_id FROM load_runs WHERE status <> 'SUCCESS')
    QUALIFY place = min(place) OVER (PARTITION BY order_id)
        AND cdc_operation <> 'D' AND order_day <= DATE '2026-03-31'
)
SELECT coalesce(old.order_id, new.order_id) AS order_id,
    CASE
        WHEN new.order_id IS NULL THEN 'removed'
        WHEN old.order_id IS NULL THEN 'restored'
        ELSE 'replaced'
    END AS effect,
    old.pipeline_run_id AS run_before,
    new.pipeline_run_id AS run_after,
    old.updated_at AS updated_before,
    new.updated_at AS updated_after
FROM stg_orders AS old
FULL JOIN rolled_back AS new ON old.order_id = new.order_id
WHERE old.pipeline_run_id IS DISTINCT FROM new.pipeline_run_id
