SELECT *, concat(recency_score, frequency_score, value_score) AS rfm_code
FROM (
    SELECT customer_id,
        1 + 5 * (rank() OVER (ORDER BY days_since_last_order DESC) - 1) // count(*) OVER ()
            AS recency_score,
        1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ()
            AS frequency_score,
        1 + 5 * (rank() OVER (ORDER BY round(lifetime_value_usd, 2)) - 1) // count(*) OVER ()
            AS value_score
    FROM dim_customers
    WHERE total_orders > 0
)
