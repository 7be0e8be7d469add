-- uses: trips
SELECT transID AS transaction_id, payCardID AS card_id, stop_id AS inferred_stop_id,
       CASE WHEN stop_id IS NULL THEN 'none' WHEN is_last THEN 'first_boarding' ELSE 'next_boarding' END AS method
FROM (
    SELECT *, lead(transID) OVER that_day IS NULL AS is_last,
           if(is_last, first_value(tapInStops) OVER that_day, lead(tapInStops) OVER that_day) AS candidate
    FROM trips
    WHERE tapInTime IS NOT NULL
    WINDOW that_day AS (PARTITION BY payCardID, tapInTime::DATE ORDER BY tapInTime, transID)
)
LEFT JOIN (SELECT DISTINCT corridor_id, stop_id FROM route_stops)
    ON corridor_id = corridorID AND stop_id = candidate AND candidate IS DISTINCT FROM tapInStops
WHERE tapOutStops IS NULL AND tapOutStopsName IS NULL
