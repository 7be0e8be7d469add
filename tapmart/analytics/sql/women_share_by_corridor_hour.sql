-- uses: trips
SELECT coalesce(corridorID, '-1') AS corridor_id, hour(tapInTime)::INTEGER AS hour_of_day,
       count(*) FILTER (payCardSex = 'F') AS women_trips, count(*) FILTER (payCardSex = 'M') AS men_trips,
       count(*) FILTER (coalesce(payCardSex, '') NOT IN ('F', 'M')) AS unknown_trips,
       count(DISTINCT payCardID) FILTER (payCardSex = 'F') AS women_cards,
       women_trips / nullif(women_trips + men_trips, 0) AS women_share
FROM trips
WHERE tapInTime IS NOT NULL
GROUP BY 1, 2
