-- uses: deliveries
SELECT DISTINCT ON (transID) transID AS transaction_id, feed_id, payCardID AS card_id, tapInStops AS tap_in_id,
       tapOutStops AS tap_out_id, tapInTime AS tap_in_timestamp, tapOutTime AS tap_out_timestamp,
       fare AS payment_amount, tapOutTime IS NOT NULL AS is_complete
FROM deliveries
WHERE transID IS NOT NULL AND payCardID IS NOT NULL
ORDER BY is_complete DESC, received_at DESC, feed_id DESC
