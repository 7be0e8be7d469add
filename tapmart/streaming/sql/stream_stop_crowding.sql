SELECT station_id, window_start, count(*) AS boardings
FROM (
    SELECT tapInStops AS station_id,
           time_bucket(INTERVAL 5 MINUTE, tapInTime) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (SELECT DISTINCT transID, tapInStops, tapInTime FROM trip_feed WHERE tapInStops <> '-1')
    WHERE COLUMNS(*) IS NOT NULL
)
GROUP BY ALL
