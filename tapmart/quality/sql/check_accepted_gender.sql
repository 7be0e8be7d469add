SELECT payCardSex AS bad_value, count(*) AS n_records, count(DISTINCT payCardID) AS n_cards
FROM trips_raw
WHERE payCardSex NOT IN ('M', 'F')
GROUP BY ALL
