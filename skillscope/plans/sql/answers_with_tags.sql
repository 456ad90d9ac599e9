-- include: qa_common
-- Each deduplicated answer with its deduplicated question's tags.
SELECT da.answer_id, da.question_id, dq.tags FROM da JOIN dq ON da.question_id = dq.question_id
