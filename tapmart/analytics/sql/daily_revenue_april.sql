-- uses: trips
SELECT tapInTime::DATE AS date_key, count(*) AS trips, sum(fare)::BIGINT AS revenue
FROM trips
WHERE month(tapInTime) = 4
GROUP BY ALL
