-- uses: trips
SELECT isodow(tapInTime) > 5 AS is_weekend, count(*) AS trips, sum(fare)::BIGINT AS revenue,
       count(DISTINCT tapInTime::DATE) AS days
FROM trips
GROUP BY ALL
