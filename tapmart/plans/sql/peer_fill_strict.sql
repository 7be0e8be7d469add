-- uses: strict_peers
SELECT transID AS transaction_id, payCardID AS card_id,
       coalesce(corridorID, (SELECT peer FROM strict_peers WHERE filled = 'corridorID' AND partner = corridorName),
                '-1') AS corridor_id,
       coalesce(corridorName, (SELECT peer FROM strict_peers WHERE filled = 'corridorName' AND partner = corridorID),
                'Unknown Route') AS corridor_name,
       coalesce(tapInStops, (SELECT peer FROM strict_peers WHERE filled = 'tapInStops' AND partner = tapInStopsName),
                '-1') AS tap_in_id,
       coalesce(tapInStopsName,
                (SELECT peer FROM strict_peers WHERE filled = 'tapInStopsName' AND partner = tapInStops),
                'Unknown Tap In Name') AS tap_in_name,
       coalesce(tapOutStops, (SELECT peer FROM strict_peers WHERE filled = 'tapOutStops' AND partner = tapOutStopsName),
                '-1') AS tap_out_id,
       coalesce(tapOutStopsName,
                (SELECT peer FROM strict_peers WHERE filled = 'tapOutStopsName' AND partner = tapOutStops),
                'Unknown Tap out Name') AS tap_out_name
FROM carded_records
