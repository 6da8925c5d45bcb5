SELECT file_name, column_name, count(*) AS row_count, count(*) FILTER (cell = '') AS empty_cells,
       count(*) FILTER (regexp_matches(cell, '^[\t-\r\x85\pZ]|[\t-\r\x85\pZ]$')) AS padded_cells,
       count(DISTINCT nullif(cell, '')) AS distinct_values,
       coalesce(max(occurrences) FILTER (cell <> ''), 0) AS top_value_count,
       min(length(nullif(cell, '')))::INT AS min_length,
       max(length(nullif(cell, '')))::INT AS max_length
FROM (
    SELECT *, count(*) OVER (PARTITION BY file_name, column_name, cell) AS occurrences
    FROM source_cells
)
GROUP BY file_name, column_name
