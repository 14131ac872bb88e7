SELECT *, coalesce(total_amount_usd, unit_price_local * quantity) AS amount FROM fact_orders
