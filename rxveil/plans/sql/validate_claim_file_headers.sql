SELECT file_name, list_has_all(names, required) AS accepted,
       list_sort([name FOR name IN required IF NOT list_contains(names, name)]) AS missing_columns,
       list_sort(list_distinct([name FOR name IN names IF NOT list_contains(required, name)]))
           AS extra_columns,
       list_sort(list_distinct([name FOR name, place IN names
           IF list_position(names, name) < place]))
           AS repeated_columns,
       data_lines
FROM (
    SELECT file_name, required, coalesce(first(fields) FILTER (line_no = 1), []) AS names,
           count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines
    FROM split_lines GROUP BY file_name, required
)
