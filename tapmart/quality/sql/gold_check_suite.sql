-- uses: dim_cards, dim_station, dim_date, fct_transaction
WITH cells AS (
    SELECT 'dim_cards' AS t, 'card_id' AS c, card_id::VARCHAR AS v FROM dim_cards
    UNION ALL SELECT 'dim_station', 'station_id', station_id FROM dim_station
    UNION ALL SELECT 'dim_date', 'date_key', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'fct_transaction', c, v
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_transaction) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
),
checks(table_name, check_name, column_name, parent) AS (
    SELECT t, unnest(['unique', 'not_null']), c, NULL
    FROM (VALUES ('dim_cards', 'card_id'), ('dim_station', 'station_id'), ('dim_date', 'date_key'),
                 ('fct_transaction', 'transaction_id')) keyed(t, c)
    UNION ALL SELECT 'fct_transaction', unnest(tests), c, parent
    FROM (VALUES (['not_null', 'relationships_not_null_safe'], 'tap_in_id', 'dim_station'),
                 (['not_null', 'relationships_not_null_safe'], 'tap_out_id', 'dim_station'),
                 (['not_null', 'relationships'], 'date_key', 'dim_date'),
                 (['not_null'], 'payment_amount', NULL),
                 (['accepted_values'], 'customer_gender', NULL)) fact(tests, c, parent)
),
counted AS (SELECT t, c, v, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, check_name, column_name, if(check_name = 'accepted_values', 'warn', 'error') AS severity,
       coalesce(sum(CASE WHEN own.v IS NULL THEN if(check_name = 'not_null', own.n, 0)
                         WHEN check_name = 'unique' THEN if(own.n > 1, 1, 0)
                         WHEN check_name = 'accepted_values' THEN if(own.v IN ('M', 'F'), 0, 1)
                         WHEN parent IS NOT NULL AND other.v IS NULL THEN own.n END), 0)::BIGINT AS failures,
       if(failures = 0, 'pass', severity) AS status
FROM checks
LEFT JOIN counted own ON own.t = table_name AND own.c = column_name
LEFT JOIN counted other ON other.t = parent AND other.v = own.v
GROUP BY table_name, check_name, column_name
