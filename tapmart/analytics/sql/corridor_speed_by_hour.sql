-- uses: trips
WITH placed AS MATERIALIZED (
    FROM trips
    WHERE abs(tapInStopsLat) <= 90 AND abs(tapInStopsLon) <= 180 AND (tapInStopsLat <> 0 OR tapInStopsLon <> 0)
      AND abs(tapOutStopsLat) <= 90 AND abs(tapOutStopsLon) <= 180 AND (tapOutStopsLat <> 0 OR tapOutStopsLon <> 0)
)
SELECT corridorID AS corridor_id, hour(tapInTime)::INTEGER AS hour_of_day, count(*) AS trips, sum(km) AS passenger_km,
       sum(km) / sum(duration) AS speed_kmh
FROM (
    SELECT *, epoch(tapOutTime - tapInTime) / 3600 AS duration,
           2 * 6371 * asin(sqrt(least(1, sin(radians(tapOutStopsLat - tapInStopsLat) / 2) ^ 2
               + cos(radians(tapInStopsLat)) * cos(radians(tapOutStopsLat))
               * sin(radians(tapOutStopsLon - tapInStopsLon) / 2) ^ 2))) AS km
    FROM placed
)
WHERE corridorID IS NOT NULL AND duration > 0 AND duration <= 3 AND km / duration <= 120
GROUP BY ALL
