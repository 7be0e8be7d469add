-- uses: fct_trip, dim_corridor, dim_station_geographic
WITH known AS (
    SELECT *, date_trunc('month', date_key)::DATE AS month_start,
           sum(payment_amount) OVER (PARTITION BY corridor_id, date_key) AS day_revenue
    FROM fct_trip
    WHERE date_key IS NOT NULL AND corridor_id <> '-1'
),
ranked AS (
    SELECT month_start, corridor_id, count(*) AS trips, sum(payment_amount)::BIGINT AS revenue,
           sum(if(isodow(date_key) >= 6, payment_amount, 0))::BIGINT AS weekend_revenue,
           first(date_key ORDER BY day_revenue DESC, date_key) AS best_date,
           (row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, corridor_id))::INTEGER AS rank_no
    FROM known
    GROUP BY month_start, corridor_id
),
busiest AS (
    SELECT month_start, corridor_id, station_id
    FROM (SELECT month_start, corridor_id, unnest([tap_in_id, tap_out_id]) AS station_id FROM known)
    WHERE station_id <> '-1'
    GROUP BY month_start, corridor_id, station_id
    QUALIFY row_number() OVER (PARTITION BY month_start, corridor_id ORDER BY count(*) DESC, station_id) = 1
)
SELECT ranked.*, corridor_name, station_id AS busiest_station_id, station_name AS busiest_station_name,
       (SELECT rank_no FROM ranked earlier
        WHERE earlier.corridor_id = ranked.corridor_id AND earlier.month_start + INTERVAL 1 MONTH = ranked.month_start
       ) AS previous_rank
FROM ranked
JOIN dim_corridor USING (corridor_id)
LEFT JOIN busiest USING (month_start, corridor_id)
LEFT JOIN dim_station_geographic USING (station_id)
