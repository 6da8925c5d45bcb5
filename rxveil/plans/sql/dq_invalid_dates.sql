SELECT file_name, column_name, pattern, count(*) AS invalid_dates
FROM patterned_cells LEFT JOIN dates ON written = cell
WHERE ends_with(column_name, '_date') AND parsed IS NULL AND regexp_matches(cell, '[^\t-\r\x85\pZ]')
GROUP BY ALL
