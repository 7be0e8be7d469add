SELECT corridorID AS corridor_id, tapInTime::DATE AS date_key, count(*) AS n
FROM (SELECT DISTINCT transID, corridorID, tapInTime FROM trips_raw)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
