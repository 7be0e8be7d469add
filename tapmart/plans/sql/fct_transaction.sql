-- uses: silver_by_card
SELECT transaction_id, card_id, customer_gender, payment_amount, tap_in_timestamp::DATE AS date_key,
       tap_in_id, tap_out_id
FROM silver_by_card
WHERE transaction_id IS NOT NULL
