-- uses: trips
WITH daily AS (SELECT tapInTime::DATE AS date_key, count(*) AS n, sum(fare) AS fares FROM trips GROUP BY ALL),
series AS (
    SELECT date_key, coalesce(n, 0) AS trips, coalesce(fares, 0)::BIGINT AS revenue
    FROM (
        SELECT DISTINCT unnest(generate_series(date_trunc('month', date_key), last_day(date_key), INTERVAL 1 DAY))::DATE
        FROM daily
    ) calendar(date_key)
    LEFT JOIN daily USING (date_key)
)
SELECT *, sum(revenue) OVER (ORDER BY date_key RANGE INTERVAL 6 DAY PRECEDING) / 7 AS mean_7_days,
       revenue - coalesce((SELECT revenue FROM series p WHERE p.date_key = s.date_key - 7), 0) AS week_change,
       (sum(revenue) OVER (PARTITION BY last_day(date_key) ORDER BY date_key))::BIGINT AS month_to_date
FROM series s
