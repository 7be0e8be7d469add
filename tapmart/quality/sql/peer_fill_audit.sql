-- uses: id_name_pairs
SELECT f.pair_name, missing, count(*) AS n_rows, count(*) FILTER (new_id IS NULL OR new_label IS NULL) AS n_unknown,
       count(new_id || new_label) FILTER (seen.id IS NULL) AS n_invented
FROM (
    SELECT pair_name,
           ['none', 'id', 'name', 'both'][1 + (id IS NULL)::INTEGER + 2 * (label IS NULL)::INTEGER] AS missing,
           coalesce(id, max(id) OVER (PARTITION BY pair_name, label)) AS new_id,
           coalesce(label, max(label) OVER (PARTITION BY pair_name, id)) AS new_label
    FROM id_name_pairs
) f
LEFT JOIN (SELECT DISTINCT * FROM id_name_pairs) seen
    ON seen.pair_name = f.pair_name AND seen.id = new_id AND seen.label = new_label
GROUP BY ALL
