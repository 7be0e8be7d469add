-- uses: landed_fields
-- One row per landed record line: its readable values, and the columns whose values are not.
SELECT line_id, file_name, line_no, n_fields, bad_columns,
       v[1] AS transID, v[2]::BIGINT AS payCardID, v[3] AS payCardBank, v[4] AS payCardName, v[5] AS payCardSex,
       v[6]::INTEGER AS payCardBirthdate, v[7] AS corridorID, v[8] AS corridorName, v[9]::INTEGER AS direction,
       v[10] AS tapInStops, v[11] AS tapInStopsName, v[12]::DOUBLE AS tapInStopsLat, v[13]::DOUBLE AS tapInStopsLon,
       v[14]::INTEGER AS stopStartSeq, v[15]::TIMESTAMP AS tapInTime,
       v[16] AS tapOutStops, v[17] AS tapOutStopsName, v[18]::DOUBLE AS tapOutStopsLat, v[19]::DOUBLE AS tapOutStopsLon,
       v[20]::INTEGER AS stopEndSeq, v[21]::TIMESTAMP AS tapOutTime, v[22]::DOUBLE AS payAmount
FROM (
    SELECT line_id, file_name, line_no, n_fields, list(if(readable, content, NULL) ORDER BY place) AS v,
           coalesce(list(column_name ORDER BY place) FILTER (NOT readable), []) AS bad_columns
    FROM (
        SELECT *, kind = 'empty' OR CASE data_type
                  WHEN 'int' THEN kind = 'int'
                  WHEN 'bigint' THEN kind IN ('int', 'bigint')
                  WHEN 'double' THEN content SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND isfinite(try_cast(content AS DOUBLE))
                  WHEN 'timestamp_ntz' THEN kind = 'time'
                  ELSE true END AS readable
        FROM landed_fields
    )
    GROUP BY ALL
)
