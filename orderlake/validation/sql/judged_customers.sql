-- Each customer record with its typed id and the names of its failing fields.
SELECT sent.* REPLACE (id.as_integer AS customer_id), concat_ws(',',
    if(city IS NOT NULL, NULL, 'city'),
    if(regexp_full_match(country, '[A-Z]{2}'), NULL, 'country'),
    if(id.as_integer > 0, NULL, 'customer_id'),
    if(customer_segment IS NOT NULL, NULL, 'customer_segment'),
    if(email IS NOT NULL, NULL, 'email'),
    if(length(name) > 0, NULL, 'name'),
    if(signup_date IS NOT NULL, NULL, 'signup_date')
) AS failed_fields
FROM customer_feed AS sent
LEFT JOIN numbers_in_text AS id ON id.text = sent.customer_id
