-- uses: bronze_columns
-- One row per field of each landed record line, with the kind of value that it spells.
SELECT line_id, file_name, line_no, n_fields, place, column_name, data_type, content,
       CASE WHEN content IS NULL THEN 'empty'
            WHEN content SIMILAR TO '-?[0-9]+' AND try_cast(content AS INTEGER) IS NOT NULL THEN 'int'
            WHEN content SIMILAR TO '-?[0-9]+' AND try_cast(content AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN content SIMILAR TO '-?[0-9]+\.[0-9]+' THEN 'decimal'
            WHEN strftime(try_strptime(content, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = content
                 AND length(content) = 19 THEN 'time'
            ELSE 'text' END AS kind
FROM (
    SELECT *, nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '') AS content
    FROM (
        SELECT line_id, file_name, line_no, len(parts) AS n_fields, unnest(parts) AS raw,
               generate_subscripts(parts, 1) AS place
        FROM (SELECT *, regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS parts FROM landing_lines)
        WHERE line_no <> 1 AND line <> ''
    )
)
LEFT JOIN bronze_columns USING (place)
