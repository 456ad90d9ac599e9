-- include: qa_common
-- Tracked terms that occur in a deduplicated question's tag text.
SELECT v.term, dq.question_id FROM dq JOIN vocab v ON contains(array_to_string(dq.tags, ','), v.term)
WHERE dq.tags IS NOT NULL
