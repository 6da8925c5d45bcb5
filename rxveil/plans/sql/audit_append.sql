SELECT * EXCLUDE (question_id) FROM question_events
UNION ALL
SELECT * FROM audit_text
