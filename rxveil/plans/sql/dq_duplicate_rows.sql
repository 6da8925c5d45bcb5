SELECT file_name, min(row_no) AS first_row_no, max(row_no) AS last_row_no,
       count(*) - 1 AS duplicate_rows
FROM (
    SELECT file_name, row_no, list(cell ORDER BY column_name) AS cells
    FROM source_cells GROUP BY ALL
)
GROUP BY file_name, cells
HAVING count(*) > 1
