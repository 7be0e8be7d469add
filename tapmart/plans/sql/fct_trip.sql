-- uses: silver_by_transaction
SELECT transaction_id, card_id, tap_in_timestamp::DATE AS date_key, corridor_id, tap_in_id, tap_out_id,
       customer_gender, payment_amount
FROM silver_by_transaction
