SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT feed_id) AS records,
       count(*) - records AS redeliveries,
       count(DISTINCT feed_id) FILTER (transID IS NULL) AS null_transaction,
       count(DISTINCT feed_id) FILTER (payCardID IS NULL) AS null_card,
       count(DISTINCT feed_id) FILTER (payCardSex NOT IN ('M', 'F')) AS bad_gender,
       count(DISTINCT feed_id) FILTER (
           tapInStops IS DISTINCT FROM boarding.stop_id OR tapOutStops IS DISTINCT FROM alighting.stop_id
       ) AS unknown_stop,
       count(DISTINCT feed_id) FILTER (received_at > tapInTime + INTERVAL 24 HOUR) AS late_records,
       CASE WHEN null_transaction + null_card > 0 THEN 'error' WHEN bad_gender + unknown_stop > 0 THEN 'warn'
            ELSE 'pass' END AS status
FROM trip_feed
LEFT JOIN (SELECT DISTINCT stop_id FROM stop_register) boarding ON boarding.stop_id = tapInStops
LEFT JOIN (SELECT DISTINCT stop_id FROM stop_register) alighting ON alighting.stop_id = tapOutStops
GROUP BY 1
