WITH terms AS (
    SELECT DISTINCT
           trim(regexp_replace(lower(member_name), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS term
    FROM member_text WHERE contains(term, ' ')
),
asked AS (
    SELECT question_id, blocked,
           trim(regexp_replace(lowered, '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS wording
    FROM routed_questions
)
SELECT question_id, count(term) AS term_count, min(strpos(wording, term))::INT AS first_position,
       count(term) > 0 AND NOT blocked AS newly_blocked
FROM asked LEFT JOIN terms ON contains(wording, term)
GROUP BY question_id, blocked
