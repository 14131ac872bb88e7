SELECT file_name AS source_file,
    nullif(arg_max_null(value, place) FILTER (name = 'product_id'), '') AS product_id,
    nullif(arg_max_null(value, place) FILTER (name = 'product_name'), '') AS product_name,
    nullif(arg_max_null(value, place) FILTER (name = 'category'), '') AS category,
    nullif(arg_max_null(value, place) FILTER (name = 'subcategory'), '') AS subcategory,
    nullif(arg_max_null(value, place) FILTER (name = 'brand'), '') AS brand,
    nullif(arg_max_null(value, place) FILTER (name = 'supplier_id'), '') AS supplier_id,
    nullif(arg_max_null(value, place) FILTER (name = 'unit_cost'), '') AS unit_cost
FROM (
    SELECT file_name, body.line_number, place,
        header.fields[place] AS name, body.fields[place] AS value
    FROM supplier_file_lines AS body
    JOIN supplier_file_lines AS header USING (file_name),
        unnest(generate_series(1, len(header.fields))) AS places(place)
    WHERE header.line_number = 1 AND body.line_number > 1 AND body.line <> ''
)
GROUP BY file_name, line_number
