-- include: qa_common
-- Question ids that answers refer to and no landed question carries.
SELECT question_id FROM missing
