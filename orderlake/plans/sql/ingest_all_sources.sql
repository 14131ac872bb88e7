SELECT source, 'run-1' AS pipeline_run_id,
    count(failed_fields) AS extracted,
    count(*) FILTER (failed_fields = '') AS valid,
    count(*) FILTER (failed_fields <> '') AS quarantined,
    count(*) FILTER (failed_fields = '') AS loaded
FROM unnest(['exchange_rates', 'orders_cdc', 'customers', 'supplier_catalog']) AS sources(source)
LEFT JOIN judged_records USING (source)
GROUP BY source
