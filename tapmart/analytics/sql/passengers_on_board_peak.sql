-- uses: trips
WITH timed AS (FROM trips WHERE corridorID IS NOT NULL AND tapInTime < tapOutTime),
moments AS (
    SELECT corridorID, tapInTime, count(*) AS n, (
        SELECT count(*) FROM timed o
        WHERE o.corridorID = t.corridorID AND o.tapInTime <= t.tapInTime AND t.tapInTime < o.tapOutTime
    ) AS on_board
    FROM timed t
    GROUP BY corridorID, tapInTime
)
SELECT corridorID AS corridor_id, tapInTime::DATE AS date_key, sum(n)::BIGINT AS boardings,
       max(on_board) AS peak_on_board, first(tapInTime ORDER BY on_board DESC, tapInTime) AS peak_at
FROM moments
GROUP BY ALL
