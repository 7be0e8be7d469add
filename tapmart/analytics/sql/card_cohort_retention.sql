WITH taps AS (
    SELECT payCardID, date_trunc('week', tapInTime)::DATE AS monday,
           min(monday) OVER (PARTITION BY payCardID) AS cohort_week
    FROM trips_raw
    WHERE tapInTime IS NOT NULL AND payCardID IS NOT NULL
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_since, count(DISTINCT payCardID) AS active_cards,
       cohort_cards, active_cards / cohort_cards AS retention
FROM taps
JOIN (SELECT cohort_week, count(DISTINCT payCardID) AS cohort_cards FROM taps GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, monday, cohort_cards
