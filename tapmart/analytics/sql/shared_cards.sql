-- uses: trips
SELECT DISTINCT payCardID AS card_id
FROM trips
WHERE tapInTime IS NOT NULL
GROUP BY payCardID, tapInTime::DATE
HAVING count(*) > 25
