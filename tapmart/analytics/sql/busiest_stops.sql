-- uses: station_taps, dim_station_geographic
SELECT (row_number() OVER (ORDER BY count(*) DESC, station_id))::INTEGER AS rank_no, station_id, station_name,
       count(*) FILTER (is_in) AS tap_ins, count(*) FILTER (NOT is_in) AS tap_outs, count(*) AS taps
FROM station_taps JOIN dim_station_geographic USING (station_id)
GROUP BY station_id, station_name
QUALIFY rank_no <= 10
