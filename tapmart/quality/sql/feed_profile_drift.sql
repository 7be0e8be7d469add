WITH sides AS (
    SELECT false AS is_new, * FROM trips_raw UNION ALL BY NAME SELECT DISTINCT true AS is_new, * FROM trip_feed
),
counted AS (
    SELECT column_name, content, count(*) FILTER (NOT is_new) AS base, count(*) FILTER (is_new) AS new,
           base / nullif((SELECT count(*) FROM sides WHERE NOT is_new), 0) AS base_share,
           new / nullif((SELECT count(*) FROM sides WHERE is_new), 0) AS new_share
    FROM (
        SELECT is_new, COLUMNS(* EXCLUDE (is_new))::VARCHAR
        FROM (SELECT * REPLACE (payAmount + 0 AS payAmount) FROM sides)
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (is_new))))
    GROUP BY column_name, content
)
SELECT column_name, sum(base_share * (content IS NULL)::INTEGER) AS base_null_share,
       sum(new_share * (content IS NULL)::INTEGER) AS new_null_share,
       count(content) FILTER (base = 0) AS new_values, count(content) FILTER (new = 0) AS lost_values,
       sum(abs(base_share - new_share)) / 2 AS distance
FROM unnest(['payCardBank', 'payCardSex', 'payCardBirthdate', 'corridorID', 'direction', 'tapInStops', 'tapOutStops',
             'payAmount']) compared(column_name)
LEFT JOIN counted USING (column_name)
GROUP BY column_name
