-- include: qa_common
-- Per tracked term: matching refreshed questions and the kept answers to them.
, m AS (SELECT v.term, kq.question_id FROM kq JOIN vocab v ON contains(array_to_string(kq.tags, ','), v.term)
        WHERE kq.tags IS NOT NULL),
  qc AS (SELECT term, count(*) AS questions FROM m GROUP BY term),
  ac AS (SELECT m.term, count(*) AS answers FROM m JOIN ka ON ka.question_id = m.question_id GROUP BY m.term)
SELECT v.term, v.rank, coalesce(qc.questions, 0) AS questions, coalesce(ac.answers, 0) AS answers
FROM vocab v LEFT JOIN qc ON qc.term = v.term LEFT JOIN ac ON ac.term = v.term
