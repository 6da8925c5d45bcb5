SELECT term, count(question_id) AS blocked_count,
       count(*) FILTER (len(matched_terms) = 1) AS only_reason_count,
       count(*) FILTER (reviewed_intent <> '') AS labelled_count,
       count(*) FILTER (reviewed_intent NOT IN ('', 'blocked')) AS needless_count,
       needless_count / nullif(labelled_count, 0) AS needless_share
FROM (SELECT unnest(terms) AS term FROM block_terms)
LEFT JOIN (SELECT question_id, matched_terms, unnest(matched_terms) AS term FROM screened_questions)
    USING (term)
LEFT JOIN question_reviews USING (question_id)
GROUP BY term
