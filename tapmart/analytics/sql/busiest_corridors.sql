-- uses: fct_trip, dim_corridor
SELECT (row_number() OVER (ORDER BY count(*) DESC, corridor_id))::INTEGER AS rank_no, corridor_id, corridor_name,
       count(*) AS trips
FROM fct_trip JOIN dim_corridor USING (corridor_id)
WHERE corridor_id <> '-1'
GROUP BY corridor_id, corridor_name
QUALIFY rank_no <= 10
