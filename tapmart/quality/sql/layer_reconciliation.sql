-- uses: trips
SELECT tapInTime::DATE AS date_key, count(*) AS bronze_rows, count(*) FILTER (payCardID IS NULL) AS no_card_rows,
       count(payCardID) FILTER (transID IS NULL) AS no_id_rows, count(transID) FILTER (NOT is_trip) AS duplicate_rows,
       count(*) FILTER (is_trip) AS trip_rows, coalesce(sum(fare) FILTER (is_trip), 0)::BIGINT AS trip_revenue,
       count(*) FILTER (is_first) AS card_grain_rows,
       coalesce(sum(fare) FILTER (is_first), 0)::BIGINT AS card_grain_revenue
FROM (
    SELECT *, place IN (SELECT place FROM trips) AS is_trip,
           place = min(place) OVER (PARTITION BY payCardID) AND transID IS NOT NULL AS is_first
    FROM carded_records
    UNION ALL BY NAME FROM trips_raw WHERE payCardID IS NULL
)
GROUP BY ALL
