-- Each delivery of the feed once, with its whole fare.
SELECT DISTINCT *, coalesce(try_cast(trunc(payAmount) AS INTEGER), 0) AS fare FROM trip_feed
