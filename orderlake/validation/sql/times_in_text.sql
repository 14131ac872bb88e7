-- The instant denoted by each well-formed text that stands in a time field.
SELECT text,
    timezone('UTC', TRY_CAST(regexp_extract(text, '^.{10}([T ][0-9:.]+)?') AS TIMESTAMP) - CASE
        WHEN text GLOB '*+??:??' THEN text[-5:]::INTERVAL
        WHEN text GLOB '*-??:??' THEN -text[-5:]::INTERVAL
        ELSE INTERVAL 0 MINUTE
    END) AS instant
FROM (
    SELECT unnest([order_date, updated_at]) AS text FROM order_feed
    UNION SELECT fetched_at FROM raw_exchange_rates
)
WHERE text NOT LIKE '0000%' AND regexp_full_match(
    text,
    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
)
