-- uses: silver_by_transaction
SELECT DISTINCT ON (corridor_id) corridor_id, corridor_name
FROM silver_by_transaction
ORDER BY corridor_name DESC
