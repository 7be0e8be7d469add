-- uses: trips
SELECT payCardID AS card_id, count(*) AS trips, count(*) FILTER (too_soon) AS overlapping_trips,
       min(tapInTime) FILTER (too_soon) AS first_overlap_at, (sum(fare) FILTER (too_soon))::BIGINT AS overlapping_fares
FROM (
    SELECT *, tapInTime < max(tapOutTime) OVER (
        PARTITION BY payCardID ORDER BY tapInTime, transID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS too_soon
    FROM trips
    WHERE tapInTime IS NOT NULL
)
GROUP BY payCardID
HAVING bool_or(too_soon)
