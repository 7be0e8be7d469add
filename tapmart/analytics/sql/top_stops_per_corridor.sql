SELECT corridorID AS corridor_id,
       (row_number() OVER (PARTITION BY corridorID ORDER BY count(*) DESC, tapInStops))::INTEGER AS rank_no,
       tapInStops AS station_id, count(*) AS boardings, count(*) / sum(count(*)) OVER (PARTITION BY corridorID) AS share
FROM (SELECT DISTINCT transID, corridorID, tapInStops FROM trips_raw WHERE tapInStops <> '-1')
WHERE COLUMNS(*) IS NOT NULL
GROUP BY corridorID, tapInStops
QUALIFY rank_no <= 3
