WITH weekly AS (
    SELECT *, count(*) OVER (PARTITION BY week_start, source) AS week_records
    FROM (
        SELECT source, failed_fields, timezone('UTC', received_at)::DATE AS day,
            day - dayofweek(day)::INTEGER AS week_start
        FROM judged_records
    )
)
SELECT week_start, source, field_name,
    count(*) AS failed_records,
    count(*) FILTER (failed_fields = field_name) AS only_failure,
    week_records,
    count(*) / week_records AS failure_rate
FROM weekly, unnest(string_split(failed_fields, ',')) AS fields(field_name)
WHERE failed_fields <> ''
GROUP BY week_start, source, field_name, week_records
