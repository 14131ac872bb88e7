SELECT * REPLACE (
    regexp_replace(product_name, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS product_name,
    regexp_replace(category, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS category,
    regexp_replace(subcategory, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS subcategory,
    regexp_replace(brand, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS brand
)
FROM raw_supplier_catalog
WHERE product_id IS NOT NULL
