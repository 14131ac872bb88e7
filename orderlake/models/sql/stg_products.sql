SELECT product_id,
    coalesce(listed.product_name, ordered.product_name) AS product_name,
    coalesce(listed.category, ordered.category) AS category,
    coalesce(listed.subcategory, ordered.subcategory) AS subcategory,
    brand, supplier_id, unit_cost
FROM raw_supplier_catalog AS listed
FULL JOIN (
    SELECT DISTINCT product_id, product_name, category, subcategory
    FROM raw_orders
    WHERE product_id IS NOT NULL
) AS ordered USING (product_id)
