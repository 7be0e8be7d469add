-- uses: carded_records
-- For each id or name column, its greatest value beside each non-null value of its partner.
SELECT filled, partner, max(peer) AS peer
FROM (
    SELECT 'corridorID' AS filled, corridorName AS partner, corridorID AS peer FROM carded_records
    UNION ALL SELECT 'corridorName', corridorID, corridorName FROM carded_records
    UNION ALL SELECT 'tapInStops', tapInStopsName, tapInStops FROM carded_records
    UNION ALL SELECT 'tapInStopsName', tapInStops, tapInStopsName FROM carded_records
    UNION ALL SELECT 'tapOutStops', tapOutStopsName, tapOutStops FROM carded_records
    UNION ALL SELECT 'tapOutStopsName', tapOutStops, tapOutStopsName FROM carded_records
)
GROUP BY ALL
