SELECT * EXCLUDE (failed_fields)
FROM judged_supplier_lines
WHERE failed_fields = ''
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY
    source_file DESC, product_name DESC, category DESC, subcategory DESC, brand DESC,
    supplier_id DESC, unit_cost DESC
) = 1
