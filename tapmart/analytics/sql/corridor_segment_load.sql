WITH rides AS (
    FROM (SELECT DISTINCT transID, corridorID, direction, stopStartSeq, stopEndSeq, tapInTime FROM trips_raw)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT corridor_id, direction, stop_seq, stop_id, sum(n)::BIGINT AS passengers,
       first(clock_hour ORDER BY n DESC, clock_hour) AS peak_hour_start, max(n) AS peak_passengers
FROM (
    SELECT s.*, date_trunc('hour', tapInTime) AS clock_hour, count(transID) AS n
    FROM (SELECT DISTINCT * FROM route_stops) s
    LEFT JOIN rides r
        ON corridorID = corridor_id AND r.direction = s.direction AND stopStartSeq <= stop_seq AND stop_seq < stopEndSeq
    GROUP BY ALL
)
GROUP BY ALL
