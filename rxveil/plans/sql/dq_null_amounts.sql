SELECT file_name, column_name, pattern, count(*) AS null_paid_amounts
FROM patterned_cells LEFT JOIN numbers ON written = cell
WHERE column_name = 'paid_amount' AND amount IS NULL
GROUP BY ALL
