WITH marked AS (
    SELECT *, coalesce(
        tapInTime - lag(tapInTime) OVER (PARTITION BY payCardID ORDER BY tapInTime) > INTERVAL 60 MINUTE, true
    ) AS opens
    FROM (SELECT DISTINCT payCardID, transID, tapInTime FROM trip_feed)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT payCardID AS card_id, min(tapInTime) AS first_tap, max(tapInTime) AS last_tap, count(*) AS taps
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY payCardID ORDER BY tapInTime) AS session_no FROM marked)
GROUP BY payCardID, session_no
