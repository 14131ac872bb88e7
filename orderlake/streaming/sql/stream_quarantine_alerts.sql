SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start,
    count(*) AS records,
    count(*) FILTER (failed_fields <> '') AS quarantined,
    quarantined / records AS quarantine_rate,
    quarantined > 50 AS alert
FROM judged_orders
GROUP BY hour_start
