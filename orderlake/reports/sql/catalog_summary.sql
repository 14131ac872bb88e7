SELECT coalesce(category, 'Uncategorized') AS category,
    count(DISTINCT product_id) AS products,
    count(DISTINCT brand) AS brands,
    count(DISTINCT subcategory) AS subcategories
FROM dim_products
GROUP BY 1
ORDER BY products DESC
