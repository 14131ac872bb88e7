WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id,
        lower(regexp_replace(email, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS address
    FROM raw_customers
    WHERE contains(email, '@')
),
reachable(customer_id, other_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM raw_customers
    UNION
    SELECT reachable.customer_id, far.customer_id
    FROM reachable
    JOIN uses AS near ON near.customer_id = other_id
    JOIN uses AS far USING (address)
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
