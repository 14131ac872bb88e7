SELECT 'raw_orders' AS layer, 'staging' AS zone, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'stg_orders', 'staging', count(*) FROM stg_orders
UNION ALL SELECT 'stg_customers', 'staging', count(*) FROM stg_customers
UNION ALL SELECT 'stg_products', 'staging', count(*) FROM stg_products
UNION ALL SELECT 'stg_exchange_rates', 'staging', count(*) FROM stg_exchange_rates
UNION ALL SELECT 'fact_orders', 'marts', count(*) FROM fact_orders
UNION ALL SELECT 'dim_customers', 'marts', count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', 'marts', count(*) FROM dim_products
UNION ALL SELECT 'dim_date', 'marts', count(*) FROM dim_date
UNION ALL SELECT 'dim_currency', 'marts', count(*) FROM dim_currency
