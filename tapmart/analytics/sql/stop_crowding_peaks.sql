SELECT station_id, count(*) AS taps, max(n) AS peak_taps, first(moment ORDER BY n DESC, moment) AS peak_start
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY station_id ORDER BY epoch_us(moment) RANGE BETWEEN CURRENT ROW AND 899999999 FOLLOWING
    ) AS n
    FROM (
        SELECT DISTINCT transID, unnest(['in', 'out']) AS tap_role, unnest([tapInStops, tapOutStops]) AS station_id,
               unnest([tapInTime, tapOutTime]) AS moment
        FROM trips_raw
    )
    WHERE COLUMNS(*) IS NOT NULL AND station_id <> '-1'
)
GROUP BY ALL
