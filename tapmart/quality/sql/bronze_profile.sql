-- uses: bronze_columns
WITH cells AS (
    SELECT *, data_type IN ('int', 'bigint', 'double') AS is_number,
           if(is_number AND isfinite(try_cast(content AS DOUBLE)), try_cast(content AS DOUBLE), NULL) AS number,
           CASE data_type WHEN 'string' THEN content WHEN 'timestamp_ntz' THEN content[:19] END AS label
    FROM (SELECT COLUMNS(*)::VARCHAR FROM trips_raw) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    JOIN bronze_columns USING (column_name)
)
SELECT column_name, data_type, count(is_number) AS row_count,
       count(content) / nullif(row_count, 0) AS not_null_proportion,
       count(DISTINCT if(is_number AND content = '-0.0', '0.0', content)) AS distinct_count,
       distinct_count / nullif(row_count, 0) AS distinct_proportion, distinct_count = row_count AS is_unique,
       min(number) AS min_number, max(number) AS max_number, avg(number) AS mean_number,
       median(number) AS median_number, stddev_pop(number) AS std_dev_population,
       stddev_samp(number) AS std_dev_sample, min(label) AS min_text, max(label) AS max_text
FROM bronze_columns LEFT JOIN cells USING (column_name, data_type)
GROUP BY column_name, data_type
