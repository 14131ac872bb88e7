WITH corrected AS (
    SELECT * REPLACE (
        upper(regexp_replace(country, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS country
    )
    FROM judged_customers
    WHERE failed_fields <> ''
),
judged_again AS (
    SELECT *, coalesce(array_to_string(list_filter(
        string_split(failed_fields, ','),
        lambda field: field <> 'country' OR NOT coalesce(regexp_full_match(country, '[A-Z]{2}'), false)
    ), ','), '') AS failed_after
    FROM corrected
)
SELECT *
FROM (
    SELECT record_id, failed_fields AS failed_before, failed_after, failed_after = '' AS released
    FROM judged_again
)
LEFT JOIN (
    SELECT record_id, customer_id, name, email, city, country, signup_date, customer_segment,
        'replay-1' AS pipeline_run_id
    FROM judged_again
    WHERE failed_after = ''
) USING (record_id)
