SELECT transID AS transaction_id, min(received_at) FILTER (tapOutTime IS NULL) AS opened_at,
       min(received_at) FILTER (tapOutTime IS NOT NULL) AS closed_at,
       if(closed_at IS NULL, 'never_closed', 'closed_late') AS status
FROM trip_feed
WHERE transID IS NOT NULL
GROUP BY transID
HAVING opened_at IS NOT NULL AND (closed_at IS NULL OR closed_at > opened_at + INTERVAL 2 HOUR)
