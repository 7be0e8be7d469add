-- uses: last_deliveries
SELECT tapInTime::DATE AS date_key, coalesce(corridorID, '-1') AS corridor_id, count(*) AS trips,
       sum(fare)::BIGINT AS revenue
FROM last_deliveries
WHERE tapInTime IS NOT NULL
GROUP BY ALL
