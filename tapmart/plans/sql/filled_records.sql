-- uses: carded_records
SELECT place, transID transaction_id, payCardID card_id, payCardBank card_bank_name, payCardName card_holder_name,
       payCardSex customer_gender, payCardBirthdate customer_birthdate,
       coalesce(corridorID, (
           SELECT max(p.corridorID) FROM carded_records p WHERE p.corridorName IS NOT DISTINCT FROM r.corridorName
       ), '-1') corridor_id,
       coalesce(corridorName, (
           SELECT max(p.corridorName) FROM carded_records p WHERE p.corridorID IS NOT DISTINCT FROM r.corridorID
       ), 'Unknown Route') corridor_name,
       direction,
       coalesce(tapInStops, (
           SELECT max(p.tapInStops) FROM carded_records p WHERE p.tapInStopsName IS NOT DISTINCT FROM r.tapInStopsName
       ), '-1') tap_in_id,
       coalesce(tapInStopsName, (
           SELECT max(p.tapInStopsName) FROM carded_records p WHERE p.tapInStops IS NOT DISTINCT FROM r.tapInStops
       ), 'Unknown Tap In Name') tap_in_name,
       tapInStopsLat tap_in_latitude, tapInStopsLon tap_in_longitude, stopStartSeq tap_in_sequence,
       tapInTime tap_in_timestamp,
       coalesce(tapOutStops, (
           SELECT max(p.tapOutStops) FROM carded_records p
           WHERE p.tapOutStopsName IS NOT DISTINCT FROM r.tapOutStopsName
       ), '-1') tap_out_id,
       coalesce(tapOutStopsName, (
           SELECT max(p.tapOutStopsName) FROM carded_records p WHERE p.tapOutStops IS NOT DISTINCT FROM r.tapOutStops
       ), 'Unknown Tap out Name') tap_out_name,
       tapOutStopsLat tap_out_latitude, tapOutStopsLon tap_out_longitude, stopEndSeq tap_out_sequence,
       tapOutTime tap_out_timestamp, fare payment_amount
FROM carded_records r
