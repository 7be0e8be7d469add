-- uses: fact_merge_upsert
SELECT date_key, coalesce(o.n, 0) AS old_trips, coalesce(n.n, 0) AS new_trips,
       coalesce(o.fares, 0)::BIGINT AS old_revenue, coalesce(n.fares, 0)::BIGINT AS new_revenue
FROM (SELECT tapInTime::DATE AS date_key, count(*) AS n, sum(fare) AS fares FROM trips GROUP BY ALL) o
FULL JOIN (SELECT date_key, count(*) AS n, sum(payment_amount) AS fares FROM fact_merge_upsert GROUP BY ALL) n
    USING (date_key)
WHERE date_key IS NOT NULL AND (old_trips <> new_trips OR old_revenue <> new_revenue)
