-- uses: daily_boardings
SELECT a.corridor_id, a.date_key + 7 AS date_key, coalesce(today.n, 0) AS boardings,
       list_median([a.n, b.n, c.n, d.n]) AS expected, if(boardings > expected, 'surge', 'drop') AS anomaly
FROM daily_boardings a
JOIN daily_boardings b ON b.corridor_id = a.corridor_id AND b.date_key = a.date_key - 7
JOIN daily_boardings c ON c.corridor_id = a.corridor_id AND c.date_key = a.date_key - 14
JOIN daily_boardings d ON d.corridor_id = a.corridor_id AND d.date_key = a.date_key - 21
LEFT JOIN daily_boardings today ON today.corridor_id = a.corridor_id AND today.date_key = a.date_key + 7
WHERE a.date_key + 7 <= (SELECT max(date_key) FROM daily_boardings) AND (boardings - expected) ^ 2 > 9 * expected
