-- uses: filled_records, trips
SELECT * EXCLUDE (place)
FROM filled_records SEMI JOIN trips USING (place)
