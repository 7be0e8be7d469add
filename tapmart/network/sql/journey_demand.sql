-- uses: linked_journeys, trips, shared_cards
WITH journeys AS (
    SELECT origin_id, destination_id, legs, started_at, ended_at
    FROM linked_journeys ANTI JOIN shared_cards USING (card_id)
    UNION ALL
    SELECT tapInStops, tapOutStops, 1, tapInTime, greatest(tapInTime, tapOutTime)
    FROM trips JOIN shared_cards ON card_id = payCardID
    WHERE tapInTime IS NOT NULL
)
SELECT origin_id, destination_id, count(*) AS journeys, count(*) FILTER (legs > 1) AS journeys_with_change,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS mean_seconds,
       EXISTS (
           FROM route_stops boarding JOIN route_stops alighting USING (corridor_id)
           WHERE boarding.stop_id = origin_id AND alighting.stop_id = destination_id
       ) AS has_direct_bus
FROM journeys
WHERE origin_id <> '-1' AND destination_id <> '-1' AND origin_id <> destination_id
GROUP BY origin_id, destination_id
