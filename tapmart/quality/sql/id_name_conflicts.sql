-- uses: id_name_pairs
SELECT entity, side, side_value, count(*) AS n_partners, sum(n)::BIGINT AS n_sightings,
       max(partner) AS greatest_partner, first(partner ORDER BY n DESC, partner) AS commonest_partner
FROM (
    SELECT *, count(*) AS n
    FROM (
        SELECT if(pair_name = 'corridor', 'corridor', 'stop') AS entity, unnest(['id', 'name']) AS side,
               unnest([id, label]) AS side_value, unnest([label, id]) AS partner
        FROM id_name_pairs
        WHERE COLUMNS(*) IS NOT NULL
    )
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) > 1
