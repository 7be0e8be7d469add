SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT 'trip_times' AS check_name, 'error' AS severity, count(tapInTime < tapOutTime) AS rows_checked,
           count(*) FILTER (tapInTime >= tapOutTime) AS failures
    FROM trips_raw WHERE payCardID IS NOT NULL
    UNION ALL
    SELECT 'stop_order', 'warn', count(stopStartSeq < stopEndSeq), count(*) FILTER (stopStartSeq >= stopEndSeq)
    FROM trips_raw WHERE direction IN (0, 1)
    UNION ALL
    SELECT 'received_after_tap', 'warn', count(tapInTime < received_at), count(*) FILTER (tapInTime >= received_at)
    FROM trip_feed
)
