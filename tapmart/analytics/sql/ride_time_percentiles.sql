SELECT corridorID AS corridor_id, direction, len(times) AS rides, list_avg(times) AS mean_seconds,
       times[(len(times) * 50 + 99) // 100] AS p50_seconds, times[(len(times) * 90 + 99) // 100] AS p90_seconds,
       times[(len(times) * 99 + 99) // 100] AS p99_seconds
FROM (
    SELECT corridorID, direction, list_sort(list(epoch(tapOutTime - tapInTime))) AS times
    FROM (SELECT DISTINCT transID, corridorID, direction, tapInTime, tapOutTime FROM trips_raw)
    WHERE COLUMNS(*) IS NOT NULL AND tapOutTime > tapInTime
    GROUP BY ALL
)
