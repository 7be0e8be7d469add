WITH stored AS (SELECT payCardID, max(payCardBank) AS bank, max(payCardBirthdate) AS born FROM trips_raw GROUP BY ALL),
merged AS (
    SELECT payCardID, max(payCardBank) AS bank, max(payCardBirthdate) AS born
    FROM (FROM trips_raw UNION ALL BY NAME FROM trip_feed)
    GROUP BY ALL
)
SELECT m.payCardID AS card_id, m.bank AS card_bank_name, m.born AS customer_birthdate,
       CASE WHEN s.payCardID IS NULL THEN 'inserted'
            WHEN s.bank IS DISTINCT FROM m.bank OR s.born IS DISTINCT FROM m.born THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM merged m LEFT JOIN stored s ON s.payCardID = m.payCardID
WHERE m.payCardID IS NOT NULL
