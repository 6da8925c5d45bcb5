SELECT month, user_role, event_count, blocked_count, blocked_count / event_count AS blocked_share,
       list_sort([name FOR name IN list_distinct(names) IF name NOT IN ('', 'None')])
           AS tables_touched
FROM (
    SELECT strftime(logged_at, '%Y-%m') AS month, user_role, count(*) AS event_count,
           count(*) FILTER (allowed_or_blocked = 'Blocked') AS blocked_count,
           flatten(list(string_split(tables_accessed, ','))) AS names
    FROM audit_text GROUP BY 1, 2
)
