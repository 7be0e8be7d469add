-- uses: trips, last_deliveries
SELECT transID AS transaction_id, payCardID AS card_id, tapInTime::DATE AS date_key,
       coalesce(corridorID, '-1') AS corridor_id, coalesce(tapInStops, '-1') AS tap_in_id,
       coalesce(tapOutStops, '-1') AS tap_out_id, fare AS payment_amount, feed_id
FROM (FROM last_deliveries UNION ALL BY NAME FROM trips ANTI JOIN last_deliveries USING (transID))
