-- uses: silver_by_card
SELECT DISTINCT moment::DATE AS date_key, year(moment)::INTEGER AS year, month(moment)::INTEGER AS month,
       day(moment)::INTEGER AS day, dayname(moment) AS day_name, isodow(moment) > 5 AS is_weekend
FROM (SELECT unnest([tap_in_timestamp, tap_out_timestamp]) AS moment FROM silver_by_card)
WHERE moment IS NOT NULL
