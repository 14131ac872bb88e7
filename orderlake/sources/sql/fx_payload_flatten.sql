WITH answers AS MATERIALIZED (
    SELECT payload_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS answer
    FROM fx_payloads
),
usable AS MATERIALIZED (
    SELECT *, TRY_CAST(coalesce(answer ->> 'timestamp', '0') AS BIGINT) AS seconds
    FROM answers
    WHERE json_type(answer, 'rates') = 'OBJECT'
        AND coalesce(json_type(answer, 'base'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(answer, 'timestamp'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND seconds BETWEEN -62135596800 AND 253402300799
),
quotes AS (
    SELECT usable.*, quote.key AS currency_code, quote.value ->> '$' AS written,
        CASE
            WHEN regexp_full_match(written, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(written AS DOUBLE))
            THEN TRY_CAST(written AS DOUBLE)
        END AS rate_to_usd
    FROM usable, json_each(answer -> 'rates') AS quote
    QUALIFY row_number() OVER (PARTITION BY payload_id, quote.key ORDER BY quote.id DESC) = 1
)
SELECT payload_id, currency_code, rate_to_usd,
    CASE WHEN rate_to_usd > 0 THEN 1 / rate_to_usd END AS inverse_rate,
    coalesce(answer ->> 'base', 'USD') AS base_currency,
    make_timestamp(seconds * 1000000)::DATE AS rate_date,
    received_at AS fetched_at
FROM quotes
