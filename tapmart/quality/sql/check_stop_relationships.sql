FROM (
    SELECT unnest(['tapInStops', 'tapOutStops']) AS column_name, unnest([tapInStops, tapOutStops]) AS stop_id, transID
    FROM trips_raw
) ANTI JOIN stop_register USING (stop_id)
WHERE stop_id IS NOT NULL
