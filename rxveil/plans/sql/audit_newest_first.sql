SELECT row_number() OVER (
           ORDER BY logged_at DESC, user_role, question_or_action, allowed_or_blocked, reason,
                    tables_accessed, privacy_status
       ) AS position,
       logged_at AS "timestamp", * EXCLUDE (logged_at)
FROM audit_text
