SELECT row_no AS member_row_no, member_token, count(DISTINCT event_no) AS request_count,
       count(DISTINCT event_no) FILTER (allowed_or_blocked <> 'Blocked') AS unblocked_count,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (
    SELECT *, lower(trim(unnest(regexp_extract_all(question_or_action, '[\w.%+@-]+')), '.')) AS word
    FROM (SELECT *, row_number() OVER () AS event_no FROM audit_text)
)
JOIN member_identifiers USING (word)
GROUP BY row_no, member_token
