-- include: qa_common
-- Newest landed version of each answer.
SELECT * FROM da
