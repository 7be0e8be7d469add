-- uses: fct_trip, dim_corridor, dim_station_geographic
SELECT transaction_id, date_key, isodow(date_key) > 5 AS is_weekend, payment_amount, corridor_id, corridor_name,
       tap_in_id, a.station_name AS in_station_name,
       a.station_latitude AS in_latitude, a.station_longitude AS in_longitude,
       tap_out_id, b.station_name AS out_station_name,
       b.station_latitude AS out_latitude, b.station_longitude AS out_longitude
FROM fct_trip
JOIN dim_corridor USING (corridor_id)
JOIN dim_station_geographic a ON a.station_id = tap_in_id
JOIN dim_station_geographic b ON b.station_id = tap_out_id
