SELECT file_name, pattern, count(DISTINCT cell) AS distinct_ids, count(*) AS unmatched_rows
FROM patterned_cells
WHERE column_name = 'member_id' AND cell NOT IN (SELECT member_id FROM member_text)
GROUP BY ALL
