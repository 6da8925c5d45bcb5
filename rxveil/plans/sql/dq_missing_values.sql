SELECT file_name, column_name, count(*) FILTER (cell = '') AS missing_values
FROM source_cells
WHERE column_name <> 'termination_date'
GROUP BY ALL
