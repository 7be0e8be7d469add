WITH taps AS (
    SELECT unnest([tapInStops, tapOutStops]) AS station_id, unnest([tapInStopsLat, tapOutStopsLat]) AS lat,
           unnest([tapInStopsLon, tapOutStopsLon]) AS lon
    FROM trips_raw
),
-- Parquet statistics leave out NaN, so DuckDB may skip a range test that NaN would fail.
listed AS (
    FROM stop_register
    WHERE isfinite(stop_lat + stop_lon) AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
      AND (stop_lat, stop_lon) <> (0, 0)
),
readings AS (
    SELECT DISTINCT station_id, lat, lon, unnest([lat, lon]) AS y, unnest([lon, lat]) AS x,
           unnest([false, true]) AS swapped
    FROM taps
    WHERE isfinite(lat) AND isfinite(lon)
),
at_stop AS (
    SELECT station_id, lat, lon, bool_and(swapped) AS swapped
    FROM readings JOIN listed ON stop_id = station_id
    WHERE abs(y) <= 90 AND abs(x) <= 180
      AND 2 * 6371000 * asin(sqrt(least(1, sin(radians(stop_lat - y) / 2) ^ 2
          + cos(radians(y)) * cos(radians(stop_lat)) * sin(radians(stop_lon - x) / 2) ^ 2))) <= 100
    GROUP BY ALL
)
SELECT station_id, count(*) AS taps, count(*) FILTER (no_fix) AS no_fix,
       count(*) FILTER (NOT no_fix AND NOT swapped) AS at_stop, count(*) FILTER (NOT no_fix AND swapped) AS swapped,
       count(*) FILTER (NOT no_fix AND swapped IS NULL) AS elsewhere
FROM (SELECT *, lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) AS no_fix FROM taps)
LEFT JOIN at_stop USING (station_id, lat, lon)
WHERE station_id IN (SELECT stop_id FROM listed)
GROUP BY station_id
