WITH weeks AS (
    SELECT corridorID AS corridor_id, date_trunc('week', tapInTime)::DATE AS valid_from, corridorName AS corridor_name,
           count(*) AS taps
    FROM trips_raw
    WHERE payCardID IS NOT NULL AND corridorID IS NOT NULL AND corridorName IS NOT NULL AND tapInTime IS NOT NULL
    GROUP BY corridor_id, valid_from, corridor_name
    QUALIFY row_number() OVER (PARTITION BY corridor_id, valid_from ORDER BY count(*) DESC, corridor_name) = 1
),
in_service AS (
    FROM (SELECT valid_from, sum(taps) AS taps FROM weeks GROUP BY valid_from)
    QUALIFY taps >= 0.1 * sum(pow(taps, 2)) OVER () / sum(taps) OVER ()
),
supported AS (
    FROM weeks
    WINDOW corridor AS (PARTITION BY corridor_id)
    QUALIFY taps >= 0.1 * sum(pow(taps, 2)) OVER corridor / sum(taps) OVER corridor
),
renamings AS (
    FROM supported SEMI JOIN in_service USING (valid_from)
    QUALIFY corridor_name IS DISTINCT FROM lag(corridor_name) OVER (PARTITION BY corridor_id ORDER BY valid_from)
)
SELECT corridor_id, (row_number() OVER in_order)::INTEGER AS version_no, corridor_name, valid_from,
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM renamings
WINDOW in_order AS (PARTITION BY corridor_id ORDER BY valid_from)
