-- uses: silver_by_transaction
WITH timed AS (
    SELECT card_id, payment_amount, corridor_id, tap_in_id AS origin, tap_out_id AS destination,
           tap_in_timestamp::DATE AS day, hour(tap_in_timestamp)::INTEGER AS hour,
           date_trunc('month', tap_in_timestamp)::DATE AS month_start
    FROM silver_by_transaction
    WHERE tap_in_timestamp IS NOT NULL
),
by_day AS (
    SELECT *, if(count(DISTINCT card_id) OVER alike >= 5, 1, NULL) AS level
    FROM timed WINDOW alike AS (PARTITION BY day, hour, corridor_id, origin, destination)
),
by_hour AS (
    SELECT * REPLACE (coalesce(level, if(count(DISTINCT card_id) OVER alike >= 5, 2, NULL)) AS level)
    FROM by_day WINDOW alike AS (PARTITION BY level, month_start, hour, corridor_id, origin, destination)
),
by_stops AS (
    SELECT * REPLACE (coalesce(level, if(count(DISTINCT card_id) OVER alike >= 5, 3, NULL)) AS level)
    FROM by_hour WINDOW alike AS (PARTITION BY level, month_start, corridor_id, origin, destination)
),
by_corridor AS (
    SELECT * REPLACE (coalesce(level, if(count(DISTINCT card_id) OVER alike >= 5, 4, NULL)) AS level)
    FROM by_stops WINDOW alike AS (PARTITION BY level, month_start, corridor_id)
)
SELECT level AS detail_level, month_start, if(level = 1, day, NULL) AS date_key,
       if(level <= 2, hour, NULL) AS hour_of_day, corridor_id, if(level <= 3, origin, NULL) AS tap_in_id,
       if(level <= 3, destination, NULL) AS tap_out_id,
       count(*) AS trips, count(DISTINCT card_id) AS cards, sum(payment_amount)::BIGINT AS revenue
FROM by_corridor
WHERE level IS NOT NULL
GROUP BY ALL
