-- uses: carded_records
SELECT unnest(['corridor', 'tap_in', 'tap_out']) AS pair_name, unnest([corridorID, tapInStops, tapOutStops]) AS id,
       unnest([corridorName, tapInStopsName, tapOutStopsName]) AS label
FROM carded_records
