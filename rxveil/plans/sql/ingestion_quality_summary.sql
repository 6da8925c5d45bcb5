SELECT *, CASE WHEN issue_count = 0 THEN 'Passed' WHEN issue_count < 80 THEN 'Warning'
               ELSE 'Needs Review' END AS status
FROM source_issues
