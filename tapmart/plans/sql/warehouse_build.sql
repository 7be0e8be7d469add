-- uses: silver_check_suite, gold_check_suite
WITH sizes(model_name, n) AS (
    SELECT 'silver', count(*) FROM silver_by_card
    UNION ALL SELECT 'dim_cards', count(*) FROM dim_cards
    UNION ALL SELECT 'dim_station', count(*) FROM dim_station
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'fct_transaction', count(*) FROM fct_transaction
),
checked AS (
    SELECT table_name AS model_name, count(*)::INTEGER AS checks_run,
           (count(*) FILTER (status = 'warn'))::INTEGER AS checks_warned,
           (count(*) FILTER (status = 'error'))::INTEGER AS checks_failed
    FROM (
        FROM silver_check_suite
        UNION ALL FROM gold_check_suite WHERE NOT EXISTS (FROM silver_check_suite WHERE status = 'error')
    )
    GROUP BY ALL
)
SELECT model_name, if(checks_run IS NULL, 'skipped', 'built') AS state, if(checks_run IS NULL, NULL, n) AS row_count,
       checks_run, checks_warned, checks_failed
FROM sizes LEFT JOIN checked USING (model_name)
