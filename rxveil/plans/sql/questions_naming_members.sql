SELECT DISTINCT question_id, row_no AS member_row_no, kind, member_token, blocked
FROM (
    SELECT *, lower(trim(unnest(regexp_extract_all(question, '[\w.%+@-]+')), '.')) AS word
    FROM routed_questions
)
JOIN member_identifiers USING (word)
