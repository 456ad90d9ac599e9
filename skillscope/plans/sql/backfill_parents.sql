-- include: qa_common
-- Deduplicated questions plus the newest archive version of each missing parent.
SELECT * FROM bq
