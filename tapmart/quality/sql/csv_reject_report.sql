-- uses: typed_lines
SELECT line_id, file_name, line_no, n_fields::INTEGER AS n_fields,
       if(n_fields = 22, 'bad_value', 'field_count') AS reason, if(n_fields = 22, bad_columns[1], NULL) AS bad_column
FROM typed_lines
WHERE n_fields <> 22 OR len(bad_columns) > 0
