SELECT logged_at, user_role, if(matched_terms = [], 'newly_allowed', 'newly_blocked') AS change,
       matched_terms
FROM (
    SELECT *, [term FOR term IN terms IF contains(lower(question_or_action), term)] AS matched_terms
    FROM (SELECT *, (SELECT terms FROM block_terms) AS terms FROM audit_text)
)
WHERE allowed_or_blocked = if(matched_terms = [], 'Blocked', 'Allowed')
