WITH keys AS (
    SELECT 'stg_orders' AS model, 'order_id' AS column_name, order_id::VARCHAR AS value
    FROM stg_orders
    UNION ALL SELECT 'fact_orders', 'order_id', order_id FROM fact_orders
    UNION ALL SELECT 'stg_customers', 'customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'dim_customers', 'customer_id', customer_id FROM dim_customers
    UNION ALL SELECT 'stg_products', 'product_id', product_id FROM stg_products
    UNION ALL SELECT 'dim_products', 'product_id', product_id FROM dim_products
    UNION ALL SELECT 'dim_date', 'date_key', date_key FROM dim_date
    UNION ALL SELECT 'dim_currency', 'currency_code', currency_code FROM dim_currency
),
offences AS (
    SELECT model, column_name, test FROM assert_row_rules
    UNION ALL SELECT 'fact_orders', column_name, test FROM assert_relationships
    UNION ALL SELECT model, column_name, 'not_null' FROM keys WHERE value IS NULL
    UNION ALL SELECT model, column_name, 'unique' FROM keys
    GROUP BY model, column_name, value HAVING count(value) > 1
    UNION ALL SELECT 'fact_orders', 'total_amount_usd', 'positive_revenue' FROM fact_orders
    WHERE total_amount_usd < 0
    UNION ALL SELECT 'stg_exchange_rates', 'currency_code', 'not_null' FROM stg_exchange_rates
    WHERE currency_code IS NULL
    UNION ALL SELECT 'stg_exchange_rates', 'rate_to_usd', 'not_null' FROM stg_exchange_rates
    WHERE rate_to_usd IS NULL
    UNION ALL SELECT 'stg_exchange_rates', 'rate_to_usd', 'positive' FROM stg_exchange_rates
    WHERE rate_to_usd <= 0
),
suite AS (
    SELECT model, column_name, test
    FROM (VALUES
        (['stg_orders', 'fact_orders'], ['order_id'], ['not_null', 'unique']),
        (['stg_customers', 'dim_customers'], ['customer_id'], ['not_null', 'unique']),
        (['stg_products', 'dim_products'], ['product_id'], ['not_null', 'unique']),
        (['dim_date'], ['date_key'], ['not_null', 'unique']),
        (['dim_currency'], ['currency_code'], ['not_null', 'unique']),
        (['dim_store'], ['store_key'], ['not_null', 'unique']),
        (['stg_orders'], ['customer_id', 'product_id', 'currency_code', 'order_date', 'store_key'],
            ['not_null']),
        (['stg_orders'], ['quantity', 'unit_price_local'], ['not_null', 'positive']),
        (['stg_exchange_rates'], ['currency_code'], ['not_null']),
        (['stg_exchange_rates'], ['rate_to_usd'], ['not_null', 'positive']),
        (['fact_orders'], ['customer_id', 'product_id', 'date_key', 'store_key'],
            ['not_null', 'relationships']),
        (['fact_orders'], ['customer_id'], ['no_orphan_orders']),
        (['fact_orders'], ['total_amount_usd'], ['not_null', 'non_negative', 'positive_revenue'])
    ) AS families(models, column_names, tests),
        unnest(models) AS each_model(model),
        unnest(column_names) AS each_column(column_name),
        unnest(tests) AS each_test(test)
)
SELECT model, column_name, test, count(offences.test) AS failures, failures = 0 AS passed
FROM suite
LEFT JOIN offences USING (model, column_name, test)
GROUP BY model, column_name, test
