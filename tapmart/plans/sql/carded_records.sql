-- Bronze rows with a card, each with its whole fare and its place in the order that decides which row stays.
SELECT t.*,
       coalesce(try_cast(trunc(payAmount) AS INTEGER), 0) AS fare,
       row_number() OVER (
           ORDER BY tapInTime NULLS FIRST, transID NULLS FIRST, payCardID, payCardBank NULLS FIRST,
                    payCardName NULLS FIRST, payCardSex NULLS FIRST, payCardBirthdate NULLS FIRST,
                    corridorID NULLS FIRST, corridorName NULLS FIRST, direction NULLS FIRST,
                    tapInStops NULLS FIRST, tapInStopsName NULLS FIRST, tapInStopsLat NULLS FIRST,
                    tapInStopsLon NULLS FIRST, stopStartSeq NULLS FIRST, tapOutStops NULLS FIRST,
                    tapOutStopsName NULLS FIRST, tapOutStopsLat NULLS FIRST, tapOutStopsLon NULLS FIRST,
                    stopEndSeq NULLS FIRST, tapOutTime NULLS FIRST, payAmount NULLS FIRST
       ) AS place
FROM trips_raw t
WHERE t.payCardID IS NOT NULL
