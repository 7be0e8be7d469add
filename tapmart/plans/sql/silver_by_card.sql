-- uses: filled_records
SELECT * EXCLUDE (place)
FROM filled_records
WHERE place IN (SELECT min(place) FROM carded_records GROUP BY payCardID)
