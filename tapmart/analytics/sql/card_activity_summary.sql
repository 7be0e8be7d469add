WITH active AS (
    SELECT payCardID, tapInTime::DATE AS date_key, count(*) AS n,
           first(tapInStops ORDER BY tapInTime, tapInStops) FILTER (tapInStops <> '-1') AS first_stop
    FROM (SELECT DISTINCT payCardID, tapInTime, tapInStops FROM trips_raw)
    WHERE tapInTime IS NOT NULL AND payCardID IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, date_key - (row_number() OVER (PARTITION BY payCardID ORDER BY date_key))::INTEGER AS streak,
           count(first_stop) OVER (PARTITION BY payCardID, first_stop) AS days_first
    FROM active
)
SELECT payCardID AS card_id, sum(n)::BIGINT AS boardings, count(*) AS active_days, min(date_key) AS first_date,
       max(date_key) AS last_date, max(streak_days) AS longest_streak,
       first(first_stop ORDER BY days_first DESC, first_stop) AS home_stop_id, max(days_first) AS home_days
FROM (SELECT *, count(*) OVER (PARTITION BY payCardID, streak) AS streak_days FROM marked)
GROUP BY ALL
