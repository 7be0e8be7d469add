-- uses: trips
WITH lost AS (
    FROM (
        SELECT transID AS transaction_id, unnest(['tap_in', 'tap_out']) AS tap_role,
               unnest([tapInStops, tapOutStops]) AS tapped, unnest([tapInStopsLat, tapOutStopsLat]) AS lat,
               unnest([tapInStopsLon, tapOutStopsLon]) AS lon
        FROM trips
    )
    WHERE coalesce(tapped, '-1') = '-1' AND abs(lat) <= 90 AND abs(lon) <= 180
),
nearest AS (
    SELECT DISTINCT ON (transaction_id, tap_role) transaction_id, tap_role, stop_id,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(stop_lat - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(stop_lat)) * sin(radians(stop_lon - lon) / 2) ^ 2))) AS distance_m
    FROM lost JOIN stop_register ON stop_lat BETWEEN lat - 0.01 AND lat + 0.01
    WHERE stop_id IS NOT NULL AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
    ORDER BY distance_m, stop_id
)
SELECT transaction_id, tap_role, stop_id, distance_m
FROM lost LEFT JOIN (FROM nearest WHERE distance_m <= 250) USING (transaction_id, tap_role)
