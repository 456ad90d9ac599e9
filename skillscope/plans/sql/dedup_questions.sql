-- include: qa_common
-- Newest landed version of each question.
SELECT * FROM dq
