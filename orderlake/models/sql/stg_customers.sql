SELECT customer_id,
    regexp_replace(name, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS name,
    lower(regexp_replace(email, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS email,
    regexp_replace(city, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS city,
    upper(regexp_replace(country, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS country,
    TRY_CAST(regexp_extract(signup_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS signup_date,
    regexp_replace(customer_segment, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')
        AS customer_segment
FROM (
    SELECT * FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY
        signup_date DESC, name DESC, email DESC, city DESC, country DESC, customer_segment DESC
    ) = 1
)
