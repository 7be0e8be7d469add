-- uses: trips, card_entries
SELECT tapInTime::DATE AS date_key, e.payCardBank AS bank_name, count(*) AS trips, sum(fare)::BIGINT AS revenue,
       count(*) FILTER (t.payCardBank <> e.payCardBank) AS disputed_trips
FROM trips t ASOF LEFT JOIN card_entries e ON t.payCardID = e.payCardID AND tapInTime >= updated_at
WHERE tapInTime IS NOT NULL
GROUP BY ALL
