SELECT product_id,
    coalesce(listed.product_name, ordered.product_name) AS product_name,
    coalesce(listed.category, ordered.category) AS category,
    coalesce(listed.subcategory, ordered.subcategory) AS subcategory,
    brand, supplier_id, unit_cost
FROM (
    SELECT * FROM raw_supplier_catalog
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY
        source_file DESC, product_name DESC, category DESC, subcategory DESC, brand DESC,
        supplier_id DESC, unit_cost DESC
    ) = 1
) AS listed
FULL JOIN (
    SELECT * FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY
        product_name IS NULL, coalesce(updated_at, order_date) DESC,
        product_name DESC, category DESC, subcategory DESC
    ) = 1
) AS ordered USING (product_id)
WHERE product_id IS NOT NULL
