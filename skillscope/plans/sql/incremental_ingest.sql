-- include: qa_common
-- The questions table after streaming all pages: the newest landed version of each question.
SELECT * FROM dq
