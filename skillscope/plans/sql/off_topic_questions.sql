-- include: qa_common
-- Questions whose tag text contains none of the tracked terms.
SELECT question_id FROM off
