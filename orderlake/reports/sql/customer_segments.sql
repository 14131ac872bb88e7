SELECT coalesce(customer_segment, 'Unknown') AS segment, count(*) AS customer_count
FROM stg_customers
GROUP BY segment
ORDER BY customer_count DESC
