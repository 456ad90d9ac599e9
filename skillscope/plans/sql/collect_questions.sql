-- include: qa_common
-- Flat question items of all landed pages, repeats kept.
SELECT * EXCLUDE (_page_id, _fetched_at) FROM qi
