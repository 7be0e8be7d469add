SELECT column_name, if(column_name = 'payCardBank', 'warn', 'error') AS severity, transID, payCardID, tapInTime
FROM (
    SELECT *,
           unnest(['transID', 'payCardID', 'payAmount', 'tapInStops', 'tapOutStops', 'tapInTime', 'payCardBank'])
               AS column_name,
           unnest([transID IS NULL, payCardID IS NULL, payAmount IS NULL, tapInStops IS NULL, tapOutStops IS NULL,
                   tapInTime IS NULL, payCardBank IS NULL]) AS fails
    FROM trips_raw
)
WHERE fails
