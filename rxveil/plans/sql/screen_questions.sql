SELECT question_id, blocked, matched_terms FROM routed_questions
