SELECT file_name, column_name, pattern, count(*) AS invalid_ssns
FROM patterned_cells
WHERE column_name = 'ssn' AND NOT regexp_full_match(cell, '\d{3}-\d\d-\d{4}')
GROUP BY ALL
