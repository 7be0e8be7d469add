-- uses: silver_by_card
SELECT card_id, card_bank_name, customer_birthdate FROM silver_by_card
