SELECT 'data_freshness' AS report, count(*) AS row_count, NULL::DOUBLE AS revenue_total
FROM data_freshness
UNION ALL SELECT 'revenue_kpis', count(*), sum(total_revenue) FROM revenue_kpis
UNION ALL SELECT 'daily_revenue', count(*), sum(daily_revenue) FROM daily_revenue
UNION ALL SELECT 'revenue_by_currency', count(*), sum(revenue_local) FROM revenue_by_currency
UNION ALL SELECT 'revenue_by_store', count(*), sum(revenue) FROM revenue_by_store
UNION ALL SELECT 'top_products', count(*), sum(revenue) FROM top_products
UNION ALL SELECT 'revenue_by_category', count(*), sum(revenue) FROM revenue_by_category
UNION ALL SELECT 'catalog_summary', count(*), NULL FROM catalog_summary
UNION ALL SELECT 'customer_segments', count(*), NULL FROM customer_segments
UNION ALL SELECT 'top_customers', count(*), sum(lifetime_revenue) FROM top_customers
UNION ALL SELECT 'customers_by_country', count(*), sum(total_revenue) FROM customers_by_country
UNION ALL SELECT 'customer_list', count(*), sum(revenue) FROM customer_list
UNION ALL SELECT 'dedup_reconciliation', count(*), NULL FROM dedup_reconciliation
UNION ALL SELECT 'layer_row_counts', count(*), NULL FROM layer_row_counts
UNION ALL SELECT 'run_history', count(*), NULL FROM run_history
UNION ALL SELECT 'fx_coverage', count(*), NULL FROM fx_coverage
