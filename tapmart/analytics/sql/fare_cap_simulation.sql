-- uses: silver_by_transaction
WITH RECURSIVE dated AS (
    SELECT card_id, corridor_id, tap_in_timestamp::DATE AS day, date_trunc('week', day) AS week,
           greatest(payment_amount, 0)::BIGINT AS fare, count(*) OVER (PARTITION BY card_id, day) AS trips_that_day,
           row_number() OVER (PARTITION BY card_id, week ORDER BY tap_in_timestamp, transaction_id) AS nth
    FROM silver_by_transaction
    WHERE tap_in_timestamp IS NOT NULL
),
marked AS MATERIALIZED (SELECT *, max(trips_that_day) OVER (PARTITION BY card_id) > 25 AS is_shared FROM dated),
charged AS (
    SELECT DISTINCT card_id, week, 0::BIGINT AS nth, NULL::DATE AS paid_on,
           0::BIGINT AS charge, 0::BIGINT AS day_total, 0::BIGINT AS week_total
    FROM marked WHERE NOT is_shared
    UNION ALL
    SELECT card_id, week, next_no, day, due, paid_today + due, week_total + due
    FROM (
        SELECT card_id, week, marked.nth AS next_no, day, week_total, if(day = paid_on, day_total, 0) AS paid_today,
               least(fare, 10000 - paid_today, 40000 - week_total) AS due
        FROM charged JOIN marked USING (card_id, week)
        WHERE marked.nth = charged.nth + 1
    )
)
SELECT date_trunc('month', day)::DATE AS month_start, corridor_id, count(*) AS trips,
       sum(fare)::BIGINT AS fare_revenue, sum(coalesce(charge, fare))::BIGINT AS capped_revenue,
       count(*) FILTER (charge < fare) AS reduced_trips, count(DISTINCT card_id) FILTER (charge < fare) AS gaining_cards
FROM marked LEFT JOIN charged USING (card_id, week, nth)
GROUP BY ALL
