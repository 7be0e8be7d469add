SELECT corridor_id, week_start, count(*) AS trips, count(*) FILTER (is_open) AS open_trips,
       open_trips / trips AS open_rate,
       sum(open_trips) OVER (PARTITION BY week_start) / sum(trips) OVER (PARTITION BY week_start) AS network_rate
FROM (
    SELECT transID, corridorID AS corridor_id, tapInTime, date_trunc('week', tapInTime)::DATE AS week_start,
           count(tapOutTime) + count(tapOutStops) + count(tapOutStopsName) = 0 AS is_open
    FROM trips_raw
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY corridor_id, week_start
