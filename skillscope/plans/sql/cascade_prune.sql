-- include: qa_common
-- Kept questions and answers after removing off-topic questions and their answers.
SELECT 'question' AS kind, question_id AS id, question_id FROM kq
UNION ALL
SELECT 'answer' AS kind, answer_id AS id, question_id FROM ka
