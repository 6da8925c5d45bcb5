SELECT question_id, intent FROM routed_questions
