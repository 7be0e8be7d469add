-- uses: deliveries
SELECT DISTINCT ON (transID) *
FROM deliveries
WHERE transID IS NOT NULL AND payCardID IS NOT NULL
ORDER BY received_at DESC, feed_id DESC
