WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, source, text, string_split(text, chr(10)) AS lines FROM documents
),
lines AS (
    SELECT row_no, source, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split
),
judged AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
           content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 8 AS is_boilerplate
    FROM lines
)
SELECT doc_id,
       if(text IS NULL, NULL, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '')) AS text,
       count(*) FILTER (is_boilerplate) AS n_lines_removed
FROM split LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id, split.text
