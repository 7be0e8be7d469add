WITH taps AS (
    SELECT is_export, unnest([tapInStops, tapOutStops]) AS id, unnest([tapInStopsName, tapOutStopsName]) AS label,
           unnest([tapInStopsLat, tapOutStopsLat]) AS lat, unnest([tapInStopsLon, tapOutStopsLon]) AS lon
    FROM (SELECT true AS is_export, * FROM trips_raw UNION ALL BY NAME SELECT false AS is_export, * FROM trip_feed)
    WHERE payCardID IS NOT NULL
),
states AS (
    SELECT is_merged, coalesce(id, '-1') AS station_id,
           if(station_id = '-1', 'Unknown/Glitch Station', max(label)) AS station_name,
           max(lat) AS station_latitude, max(lon) AS station_longitude
    FROM (SELECT *, unnest(if(is_export, [false, true], [true])) AS is_merged FROM taps)
    GROUP BY is_merged, station_id
)
SELECT merged.* EXCLUDE (is_merged),
       CASE WHEN old.station_id IS NULL THEN 'inserted'
            WHEN merged.station_name IS DISTINCT FROM old.station_name
              OR merged.station_latitude IS DISTINCT FROM old.station_latitude
              OR merged.station_longitude IS DISTINCT FROM old.station_longitude THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM (FROM states WHERE is_merged) merged
LEFT JOIN (FROM states WHERE NOT is_merged) old ON old.station_id = merged.station_id
