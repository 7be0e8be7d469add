WITH boarded AS (
    SELECT corridorID AS corridor_id, direction, isodow(tapInTime) > 5 AS is_weekend, tapInTime
    FROM (SELECT DISTINCT transID, corridorID, direction, tapInTime FROM trips_raw)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT corridor_id, direction, is_weekend, count(*) AS boardings, count(DISTINCT tapInTime::DATE) AS service_days,
       first(hour(tapInTime) ORDER BY n DESC, hour(tapInTime))::INTEGER AS peak_hour, max(n) AS peak_boardings,
       peak_boardings / boardings AS peak_share, peak_boardings / service_days AS peak_per_day
FROM (SELECT *, count(*) OVER (PARTITION BY corridor_id, direction, is_weekend, hour(tapInTime)) AS n FROM boarded)
GROUP BY corridor_id, direction, is_weekend
