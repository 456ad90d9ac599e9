-- include: qa_common
-- Flat answer items of all landed pages, repeats kept.
SELECT * EXCLUDE (_page_id, _fetched_at) FROM ai
