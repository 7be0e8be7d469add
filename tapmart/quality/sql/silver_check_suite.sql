-- uses: silver_by_card
SELECT 'silver' AS table_name, *, if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT 'unique' AS check_name, 'transaction_id' AS column_name, 'error' AS severity, count(*) AS failures
    FROM (SELECT 1 FROM silver_by_card GROUP BY transaction_id HAVING count(transaction_id) > 1)
    UNION ALL SELECT 'not_null', 'transaction_id', 'error', count(*) - count(transaction_id) FROM silver_by_card
    UNION ALL SELECT 'not_null', 'card_id', 'error', count(*) - count(card_id) FROM silver_by_card
    UNION ALL SELECT 'not_null', 'payment_amount', 'error', count(*) - count(payment_amount) FROM silver_by_card
    UNION ALL SELECT 'not_null', 'card_bank_name', 'warn', count(*) - count(card_bank_name) FROM silver_by_card
    UNION ALL SELECT 'accepted_values', 'customer_gender', 'warn', count(DISTINCT customer_gender)
    FROM silver_by_card WHERE customer_gender NOT IN ('M', 'F')
)
