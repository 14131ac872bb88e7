WITH observations AS (
    SELECT customer_id, start_time,
        regexp_replace(customer_segment, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS segment
    FROM raw_customers
    JOIN load_runs ON run_id = pipeline_run_id
    QUALIFY row_number() OVER (PARTITION BY customer_id, start_time ORDER BY
        signup_date DESC, name DESC, email DESC, city DESC, country DESC, customer_segment DESC
    ) = 1
),
changes AS (
    SELECT * FROM observations
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY start_time)
    QUALIFY row_number() OVER in_time = 1 OR segment IS DISTINCT FROM lag(segment) OVER in_time
)
SELECT customer_id,
    row_number() OVER by_start AS version_no,
    segment AS customer_segment,
    start_time AS valid_from,
    lead(start_time) OVER by_start AS valid_to,
    lead(start_time) OVER by_start IS NULL AS is_current
FROM changes
WINDOW by_start AS (PARTITION BY customer_id ORDER BY start_time)
