WITH job_options(run_id, prefix, expected) AS (
    VALUES ('run-1', 'price_list_', ['product_id', 'unit_cost', 'remarks']),
        ('run-2', 'supplier_catalog_', ['product_id', 'product_name', 'category', 'subcategory',
            'brand', 'supplier_id', 'unit_cost'])
)
SELECT file_name, run_id AS pipeline_run_id,
    coalesce(array_to_string(
        list_filter(expected, lambda name: NOT list_contains(header.fields, name)), ','
    ), '') AS missing_columns,
    count(*) FILTER (failed_fields = '') AS loaded,
    count(*) FILTER (failed_fields <> '') AS quarantined
FROM supplier_file_lines AS header
JOIN job_options ON starts_with(file_name, prefix)
LEFT JOIN judged_drop_lines ON source_file = file_name
WHERE line_number = 1 AND file_name NOT IN (SELECT file_name FROM file_manifest)
GROUP BY ALL
