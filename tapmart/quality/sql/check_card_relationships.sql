SELECT payCardID, count(*) AS n_records, min(tapInTime) AS first_seen, max(tapInTime) AS last_seen
FROM trips_raw ANTI JOIN card_register USING (payCardID)
GROUP BY payCardID
HAVING payCardID IS NOT NULL
