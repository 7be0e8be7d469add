-- uses: silver_by_transaction
SELECT grouping(month_start) = 1 AS all_months, grouping(corridor_id) = 1 AS all_corridors,
       grouping(card_bank_name) = 1 AS all_banks, month_start, corridor_id, card_bank_name,
       count(*) AS trips, sum(payment_amount)::BIGINT AS revenue, count(DISTINCT card_id) AS cards
FROM (SELECT *, date_trunc('month', tap_in_timestamp)::DATE AS month_start FROM silver_by_transaction)
GROUP BY CUBE (month_start, corridor_id, card_bank_name)
HAVING count(*) > 0
