-- uses: typed_lines
SELECT line_id, transID AS transaction_id, payCardID AS card_id, payCardBirthdate AS customer_birthdate,
       coalesce(try_cast(trunc(payAmount) AS INTEGER), 0) AS payment_amount,
       tapInStopsLat AS tap_in_latitude, tapInStopsLon AS tap_in_longitude,
       tapOutStopsLat AS tap_out_latitude, tapOutStopsLon AS tap_out_longitude,
       tapInTime AS tap_in_timestamp, tapOutTime AS tap_out_timestamp, tapInTime::DATE AS date_key,
       len(bad_columns)::INTEGER AS bad_fields
FROM typed_lines
WHERE n_fields = 22 AND payCardID IS NOT NULL
