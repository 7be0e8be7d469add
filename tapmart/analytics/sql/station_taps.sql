-- uses: fct_trip
FROM (
    SELECT corridor_id, unnest([tap_in_id, tap_out_id]) AS station_id, unnest([true, false]) AS is_in FROM fct_trip
)
WHERE station_id <> '-1'
