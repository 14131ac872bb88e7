-- Each supplier line with its typed numbers and the names of its failing fields.
SELECT product.as_integer AS product_id, product_name, category, subcategory, brand,
    supplier.as_integer AS supplier_id, cost.as_decimal AS unit_cost, source_file,
    concat_ws(',',
        if(length(brand) > 0, NULL, 'brand'),
        if(length(category) > 0, NULL, 'category'),
        if(product.as_integer > 0, NULL, 'product_id'),
        if(length(product_name) > 0, NULL, 'product_name'),
        if(length(subcategory) > 0, NULL, 'subcategory'),
        if(supplier.as_integer > 0, NULL, 'supplier_id'),
        if(cost.as_decimal >= 0, NULL, 'unit_cost')
    ) AS failed_fields
FROM drop_lines AS sent
LEFT JOIN numbers_in_text AS product ON product.text = sent.product_id
LEFT JOIN numbers_in_text AS supplier ON supplier.text = sent.supplier_id
LEFT JOIN numbers_in_text AS cost ON cost.text = sent.unit_cost
