-- uses: station_taps
SELECT station_id, corridor_id, count(*) FILTER (is_in) AS tap_ins, count(*) FILTER (NOT is_in) AS tap_outs,
       count(*) OVER station AS n_corridors, count(*) / sum(count(*)) OVER station AS weight,
       row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, corridor_id) = 1 AS is_main
FROM station_taps
WHERE corridor_id <> '-1'
GROUP BY station_id, corridor_id
WINDOW station AS (PARTITION BY station_id)
