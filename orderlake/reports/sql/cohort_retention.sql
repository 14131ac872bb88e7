WITH cohort_orders AS (
    SELECT *,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fact_orders
    WHERE customer_id IS NOT NULL AND date_key IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM cohort_orders GROUP BY 1
)
SELECT cohort_month,
    date_diff('month', cohort_month, order_date) AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention,
    sum(total_amount_usd) AS revenue
FROM cohort_orders
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
