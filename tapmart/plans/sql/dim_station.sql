-- uses: silver_by_card
SELECT id AS station_id, if(id = '-1', 'Unknown/Glitch Station', max(label)) AS station_name,
       max(COLUMNS('^corridor_')), max(lat) AS station_latitude, max(lon) AS station_longitude
FROM (
    SELECT unnest([tap_in_id, tap_out_id]) AS id, unnest([tap_in_name, tap_out_name]) AS label,
           unnest([tap_in_latitude, tap_out_latitude]) AS lat, unnest([tap_in_longitude, tap_out_longitude]) AS lon,
           corridor_id, corridor_name
    FROM silver_by_card
)
GROUP BY id
