SELECT transID, any_value(n_records) AS n_records, any_value(n_versions) AS n_versions,
       coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (n_values > 1), '') AS differing_columns
FROM (
    SELECT transID, count(*) AS n_records, count(DISTINCT t) AS n_versions,
           count(DISTINCT [COLUMNS(* EXCLUDE (transID))]) AS '\0'
    FROM trips_raw t
    GROUP BY transID
    HAVING count(transID) > 1
) UNPIVOT (n_values FOR column_name IN (COLUMNS(* EXCLUDE (transID, n_records, n_versions))))
JOIN (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE trips_raw)) USING (column_name)
GROUP BY transID
