WITH RECURSIVE spellings AS (
    SELECT DISTINCT *
    FROM (
        SELECT unnest([tapInStops, tapOutStops]) AS id, unnest([tapInStopsName, tapOutStopsName]) AS label
        FROM trips_raw
        WHERE trips_raw.payCardID IS NOT NULL
    )
    WHERE id NOT IN ('', '-1')
),
reached(station_id, other) AS (
    SELECT id, id FROM spellings
    UNION
    SELECT station_id, b.id
    FROM reached JOIN spellings a ON a.id = other JOIN spellings b ON b.label = a.label AND b.label <> ''
)
SELECT station_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
