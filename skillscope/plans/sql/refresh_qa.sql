-- include: qa_common
-- The refreshed questions table.
SELECT * FROM kq
