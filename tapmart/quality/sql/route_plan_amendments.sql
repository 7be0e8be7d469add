WITH votes AS (
    SELECT corridor_id, direction, stop_seq, observed_stop_id, count(*) AS taps
    FROM (
        SELECT corridorID AS corridor_id, direction, unnest([stopStartSeq, stopEndSeq]) AS stop_seq,
               unnest([tapInStops, tapOutStops]) AS observed_stop_id
        FROM trips_raw
    )
    WHERE corridor_id IS NOT NULL AND direction IS NOT NULL AND stop_seq IS NOT NULL
      AND observed_stop_id NOT IN ('', '-1')
    GROUP BY ALL
)
SELECT corridor_id, direction, stop_seq, stop_id AS planned_stop_id, observed_stop_id, taps, share,
       if(stop_id IS NULL, 'add', 'replace') AS amendment
FROM (SELECT *, taps / sum(taps) OVER (PARTITION BY corridor_id, direction, stop_seq) AS share FROM votes)
LEFT JOIN (SELECT DISTINCT * FROM route_stops) USING (corridor_id, direction, stop_seq)
WHERE taps >= 3 AND share > 0.5 AND stop_id IS DISTINCT FROM observed_stop_id
