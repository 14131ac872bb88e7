SELECT coalesce(region, 'Unknown') AS region,
    coalesce(country_name, 'Unknown') AS country_name,
    count(DISTINCT customer_id) AS customers,
    count(order_id) AS orders,
    round(coalesce(sum(amount), 0), 2) AS revenue
FROM dim_customers
LEFT JOIN order_revenue USING (customer_id)
LEFT JOIN country_regions ON country_code = country
GROUP BY 1, 2
