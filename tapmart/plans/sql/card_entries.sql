-- The card register, with one entry per card and time.
SELECT DISTINCT ON (payCardID, updated_at) *
FROM card_register
WHERE payCardID IS NOT NULL
ORDER BY record_id DESC
