-- The verdict on every record that one ingestion run sees.
SELECT 'exchange_rates' AS source, fetched_at AS received_at, failed_fields FROM judged_rates
UNION ALL SELECT 'orders_cdc', received_at, failed_fields FROM judged_orders
UNION ALL SELECT 'customers', received_at, failed_fields FROM judged_customers
UNION ALL SELECT 'supplier_catalog', received_at, failed_fields
FROM judged_supplier_lines
JOIN supplier_files ON file_name = source_file
WHERE file_name NOT IN (SELECT file_name FROM file_manifest)
