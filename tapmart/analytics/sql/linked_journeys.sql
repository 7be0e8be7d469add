-- uses: trips
WITH marked AS (
    SELECT *, greatest(tapInTime, tapOutTime) AS ended, row_number() OVER card AS trip_no,
           coalesce(tapInTime > lag(ended) OVER card + INTERVAL 30 MINUTE, true) AS opens
    FROM trips
    WHERE tapInTime IS NOT NULL
    WINDOW card AS (PARTITION BY payCardID ORDER BY tapInTime, transID)
)
SELECT payCardID AS card_id, journey_no, count(*) AS legs, min(tapInTime) AS started_at,
       last(ended ORDER BY trip_no) AS ended_at, first(tapInStops ORDER BY trip_no) AS origin_id,
       last(tapOutStops ORDER BY trip_no) AS destination_id, sum(fare)::BIGINT AS fare_total
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY payCardID ORDER BY trip_no) AS journey_no FROM marked)
GROUP BY ALL
