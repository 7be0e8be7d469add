-- uses: silver_by_card, dim_cards, dim_station, dim_date, fct_transaction, fact_merge_upsert, stream_daily_revenue
WITH published(layer, table_name, definitions) AS (
    VALUES
    ('bronze', 'trips_raw',
     'transID string, payCardID bigint, payCardBank string, payCardName string, payCardSex string,
      payCardBirthdate int, corridorID string, corridorName string, direction int, tapInStops string,
      tapInStopsName string, tapInStopsLat double, tapInStopsLon double, stopStartSeq int, tapInTime timestamp_ntz,
      tapOutStops string, tapOutStopsName string, tapOutStopsLat double, tapOutStopsLon double, stopEndSeq int,
      tapOutTime timestamp_ntz, payAmount double'),
    ('silver', 'silver_by_card',
     'transaction_id string, card_id bigint, card_bank_name string, card_holder_name string, customer_gender string,
      customer_birthdate int, payment_amount int, tap_in_latitude double, tap_in_longitude double,
      tap_out_latitude double, tap_out_longitude double, corridor_name string, corridor_id string, direction int,
      tap_in_name string, tap_in_id string, tap_in_sequence int, tap_out_sequence int, tap_out_name string,
      tap_out_id string, tap_in_timestamp timestamp_ntz, tap_out_timestamp timestamp_ntz'),
    ('gold', 'dim_cards', 'card_id bigint, card_bank_name string, customer_birthdate int'),
    ('gold', 'dim_station',
     'station_id string, station_name string, corridor_id string, corridor_name string, station_latitude double,
      station_longitude double'),
    ('gold', 'dim_date', 'date_key date, year int, month int, day int, day_name string, is_weekend boolean'),
    ('gold', 'fct_transaction',
     'transaction_id string, card_id bigint, customer_gender string, payment_amount int, date_key date,
      tap_in_id string, tap_out_id string'),
    ('gold', 'fact_merge_upsert',
     'transaction_id string, card_id bigint, date_key date, corridor_id string, tap_in_id string, tap_out_id string,
      payment_amount int, feed_id bigint'),
    ('gold', 'stream_daily_revenue', 'date_key date, corridor_id string, trips bigint, revenue bigint')
),
defined AS (
    SELECT layer, table_name, regexp_extract_all(definitions, '\w+ \w+') AS listed,
           generate_subscripts(listed, 1)::INTEGER AS column_no, string_split(unnest(listed), ' ') AS definition
    FROM published
),
gaps AS (
    SELECT 'trips_raw' AS held_by, COLUMNS(*) IS NULL FROM trips_raw
    UNION ALL BY NAME SELECT 'silver_by_card' AS held_by, COLUMNS(*) IS NULL FROM silver_by_card
    UNION ALL BY NAME SELECT 'dim_cards' AS held_by, COLUMNS(*) IS NULL FROM dim_cards
    UNION ALL BY NAME SELECT 'dim_station' AS held_by, COLUMNS(*) IS NULL FROM dim_station
    UNION ALL BY NAME SELECT 'dim_date' AS held_by, COLUMNS(*) IS NULL FROM dim_date
    UNION ALL BY NAME SELECT 'fct_transaction' AS held_by, COLUMNS(*) IS NULL FROM fct_transaction
    UNION ALL BY NAME SELECT 'fact_merge_upsert' AS held_by, COLUMNS(*) IS NULL FROM fact_merge_upsert
    UNION ALL BY NAME SELECT 'stream_daily_revenue' AS held_by, COLUMNS(*) IS NULL FROM stream_daily_revenue
),
cells AS (FROM gaps UNPIVOT (is_null FOR held_in IN (COLUMNS(* EXCLUDE held_by))))
SELECT layer, table_name, definition[1] AS column_name, column_no, definition[2] AS data_type,
       count(is_null) AS row_count, count(*) FILTER (is_null) AS null_count
FROM defined LEFT JOIN cells ON held_by = table_name AND held_in = definition[1]
GROUP BY ALL
