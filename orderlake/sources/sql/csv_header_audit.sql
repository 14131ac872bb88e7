SELECT file_name,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    len(missing) = 0 AS is_complete,
    data_rows
FROM (
    SELECT *, list_filter(
        ['product_id', 'product_name', 'category', 'subcategory', 'brand', 'supplier_id',
            'unit_cost'],
        lambda name: NOT list_contains(header, name)
    ) AS missing
    FROM (
        SELECT file_name, arg_min(fields, line_number) AS header,
            count(*) FILTER (line_number > 1 AND line <> '') AS data_rows
        FROM supplier_file_lines
        WHERE file_name GLOB 'supplier_catalog_*'
        GROUP BY file_name
    )
)
