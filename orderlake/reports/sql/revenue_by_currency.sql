SELECT currency_code,
    round(sum(unit_price_local * quantity), 2) AS revenue_local,
    count(*) AS orders
FROM fact_orders
GROUP BY currency_code
ORDER BY revenue_local DESC, currency_code
LIMIT 10
