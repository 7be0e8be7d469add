SELECT corridor_id, tap_role, count(*) AS taps, count(*) FILTER (NOT complete) AS incomplete,
       count(*) FILTER (complete AND stop_id IS NULL) AS unplanned, count(*) FILTER (stop_id = tapped) AS matched,
       count(*) FILTER (stop_id <> tapped) AS wrong_stop
FROM (
    SELECT *, tapped IS NOT NULL AND stop_seq IS NOT NULL AND direction IS NOT NULL AS complete
    FROM (
        SELECT corridorID AS corridor_id, direction, unnest(['tap_in', 'tap_out']) AS tap_role,
               unnest([tapInStops, tapOutStops]) AS tapped, unnest([stopStartSeq, stopEndSeq]) AS stop_seq
        FROM trips_raw
        WHERE corridorID IS NOT NULL
    )
)
LEFT JOIN (SELECT DISTINCT * FROM route_stops) USING (corridor_id, direction, stop_seq)
GROUP BY ALL
