-- uses: landed_fields
SELECT column_name,
       CASE WHEN bool_and(nullif(kind, 'empty') = 'int') THEN 'int'
            WHEN bool_and(nullif(kind, 'empty') IN ('int', 'bigint')) THEN 'bigint'
            WHEN bool_and(nullif(kind, 'empty') IN ('int', 'bigint', 'decimal')) THEN 'double'
            WHEN bool_and(nullif(kind, 'empty') = 'time') THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind IN ('int', 'bigint')) AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'time') AS n_time,
       count(*) FILTER (kind = 'text') AS n_text
FROM bronze_columns LEFT JOIN (FROM landed_fields WHERE n_fields = 22) USING (column_name)
GROUP BY column_name
