WITH fares AS (
    SELECT coalesce(corridorID, '-1') AS corridor_id, payAmount AS amount,
           try_cast(trunc(payAmount) AS INTEGER) AS whole
    FROM trips_raw
)
SELECT corridor_id, count(*) AS records,
       count(*) FILTER (amount IS NULL) AS n_missing,
       count(amount) - count(whole) AS n_out_of_range,
       count(whole) FILTER (amount < 0) AS n_negative,
       count(*) FILTER (amount > 0 AND amount <> whole) AS n_fractional,
       count(*) FILTER (amount = 0) AS n_free,
       count(*) FILTER (amount > 0 AND amount = whole) AS n_whole,
       (
           SELECT whole FROM fares sound
           WHERE sound.corridor_id = fares.corridor_id AND amount >= 0 AND amount = whole
           GROUP BY whole ORDER BY count(*) DESC, whole LIMIT 1
       ) AS usual_fare
FROM fares
GROUP BY corridor_id
