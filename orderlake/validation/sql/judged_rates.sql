-- Each quote of a usable answer with the names of its failing fields.
SELECT *, concat_ws(',',
    if(regexp_full_match(currency_code, '[A-Z]{3}'), NULL, 'currency_code'),
    if(rate_to_usd > 0, NULL, 'rate_to_usd')
) AS failed_fields
FROM fx_payload_flatten
