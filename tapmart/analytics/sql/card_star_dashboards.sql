-- uses: fct_transaction, dim_date, silver_by_card
SELECT 'daily_revenue_april' AS dashboard, date_key::VARCHAR AS item, sum(payment_amount)::BIGINT AS amount
FROM fct_transaction JOIN dim_date USING (date_key)
WHERE month = 4
GROUP BY date_key
UNION ALL
SELECT 'income_weekend_weekday', if(is_weekend, 'weekend', 'weekday'), sum(payment_amount)::BIGINT
FROM fct_transaction JOIN dim_date USING (date_key)
GROUP BY is_weekend
UNION ALL (
    SELECT 'busiest_corridors', corridor_id, count(*)
    FROM fct_transaction JOIN silver_by_card USING (card_id)
    WHERE corridor_id <> '-1'
    GROUP BY corridor_id ORDER BY count(*) DESC, corridor_id LIMIT 10
)
UNION ALL (
    SELECT 'busiest_stops', station_id, count(*)
    FROM (SELECT unnest([tap_in_id, tap_out_id]) AS station_id FROM fct_transaction)
    WHERE station_id <> '-1'
    GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 10
)
