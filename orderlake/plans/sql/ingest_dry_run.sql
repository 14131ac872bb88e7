SELECT source, failed_fields,
    count(*) AS records,
    (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS source_records
FROM judged_records
GROUP BY source, failed_fields
