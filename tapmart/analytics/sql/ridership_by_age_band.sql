-- uses: trips
SELECT if(years BETWEEN 0 AND 109, years // 10 * 10, NULL)::INTEGER AS age_band, isodow(tapInTime) > 5 AS is_weekend,
       count(*) AS trips, count(DISTINCT payCardID) AS cards, sum(fare)::BIGINT AS revenue
FROM (SELECT *, year(tapInTime) - max(payCardBirthdate) OVER (PARTITION BY payCardID) AS years FROM trips)
WHERE tapInTime IS NOT NULL
GROUP BY ALL
