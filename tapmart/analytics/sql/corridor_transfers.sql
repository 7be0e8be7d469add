-- uses: trips
SELECT from_corridor_id, corridorID AS to_corridor_id, count(*) AS transfers, count(DISTINCT payCardID) AS cards,
       count(*) FILTER (left_at = tapInStops) AS same_stop_transfers, avg(wait) AS mean_wait_seconds
FROM (
    SELECT *, lag(corridorID) OVER card AS from_corridor_id, lag(tapOutStops) OVER card AS left_at,
           epoch(tapInTime - lag(tapOutTime) OVER card) AS wait
    FROM trips
    WHERE tapInTime IS NOT NULL
    WINDOW card AS (PARTITION BY payCardID ORDER BY tapInTime, transID)
)
WHERE from_corridor_id <> corridorID AND wait BETWEEN 0 AND 1800
GROUP BY ALL
