WITH arrivals AS (
    SELECT transID, tapInTime, min(received_at) AS known_at,
           row_number() OVER (PARTITION BY transID ORDER BY known_at, tapInTime) = 1
               AND transID NOT IN (SELECT transID FROM trips_raw WHERE transID IS NOT NULL) AS is_new
    FROM trip_feed
    WHERE transID IS NOT NULL AND tapInTime IS NOT NULL
    GROUP BY transID, tapInTime
)
SELECT tapInTime::DATE AS date_key, count(*) FILTER (is_new) AS new_trips,
       count(*) FILTER (is_new AND known_at - tapInTime <= INTERVAL 15 MINUTE) AS within_15_minutes,
       count(*) FILTER (is_new AND known_at - tapInTime <= INTERVAL 1 HOUR) AS within_1_hour,
       count(*) FILTER (is_new AND known_at - tapInTime <= INTERVAL 24 HOUR) AS within_24_hours,
       max(known_at) FILTER (is_new) AS complete_at,
       count(*) FILTER (NOT is_new) AS corrected_trips, max(known_at) FILTER (NOT is_new) AS corrected_at
FROM arrivals
GROUP BY ALL
