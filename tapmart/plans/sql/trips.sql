-- uses: carded_records
FROM carded_records
WHERE place IN (SELECT min(place) FROM carded_records WHERE transID IS NOT NULL GROUP BY transID)
