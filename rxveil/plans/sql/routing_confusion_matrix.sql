SELECT reviewed_intent, intent AS routed_intent, count(*) AS question_count,
       count(*) / sum(count(*)) OVER (PARTITION BY reviewed_intent) AS share_of_reviewed,
       count(*) / sum(count(*)) OVER (PARTITION BY intent) AS share_of_routed
FROM routed_questions JOIN question_reviews USING (question_id)
WHERE reviewed_intent <> ''
GROUP BY reviewed_intent, intent
