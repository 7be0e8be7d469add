-- uses: card_entries
SELECT payCardID AS card_id, (row_number() OVER card)::INTEGER AS version_no, payCardBank AS card_bank_name,
       payCardSex AS customer_gender, payCardBirthdate AS customer_birthdate, updated_at AS valid_from,
       lead(updated_at) OVER card AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *, {bank: payCardBank, sex: payCardSex, born: payCardBirthdate} AS tracked
    FROM card_entries
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY payCardID ORDER BY updated_at)
)
WINDOW card AS (PARTITION BY payCardID ORDER BY updated_at)
