SELECT column_name, row_number() OVER () AS place,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type
FROM (DESCRIBE FROM main.trips_raw)
