-- uses: fct_trip
WITH pairs AS (
    SELECT tap_in_id AS origin_id, tap_out_id AS destination_id, count(*) AS trips,
           count(*) FILTER (isodow(date_key) > 5) AS weekend_trips, count(DISTINCT card_id) AS cards,
           sum(payment_amount)::BIGINT AS revenue
    FROM fct_trip
    WHERE '-1' NOT IN (tap_in_id, tap_out_id)
    GROUP BY ALL
)
SELECT p.*, coalesce(back.trips, 0) AS reverse_trips
FROM pairs p LEFT JOIN pairs back ON back.origin_id = p.destination_id AND back.destination_id = p.origin_id
