-- uses: trips, shared_cards
WITH taps AS (
    SELECT *, card_id IS NOT NULL AS is_shared,
           if(is_shared, tapOutStops, NULL) AS left_from, if(is_shared, tapOutTime, NULL) AS left_at
    FROM trips LEFT JOIN shared_cards ON card_id = payCardID
    WHERE tapInTime IS NOT NULL
),
marked AS (
    SELECT *, coalesce(tapInTime - lag(tapInTime) OVER alike > INTERVAL 60 SECOND, true) AS opens
    FROM taps
    WHERE NOT is_shared OR tapOutTime IS NOT NULL
    WINDOW alike AS (PARTITION BY payCardID, corridorID, tapInStops, left_from, left_at ORDER BY tapInTime, transID)
),
rides AS (
    SELECT *, count(*) FILTER (opens) OVER alike AS ride_no
    FROM marked
    WINDOW alike AS (PARTITION BY payCardID, corridorID, tapInStops, left_from, left_at ORDER BY tapInTime, transID)
)
SELECT payCardID AS card_id, is_shared, corridorID AS corridor_id, tapInStops AS tap_in_id,
       min(tapInTime) AS tap_in_timestamp, min(transID) FILTER (opens) AS kept_transaction_id, count(*) AS charges,
       (sum(greatest(fare, 0)) FILTER (NOT opens))::BIGINT AS refund
FROM rides
GROUP BY payCardID, is_shared, corridorID, tapInStops, left_from, left_at, ride_no
HAVING count(*) > 1
