-- include: qa_common
-- Refreshed questions and kept answers per UTC day after the start cutoff, days in both.
, q AS (SELECT CAST(to_timestamp(creation_date) AS DATE) AS day, count(*) AS questions
        FROM kq WHERE creation_date > 1709251200 GROUP BY 1),
  a AS (SELECT CAST(to_timestamp(creation_date) AS DATE) AS day, count(*) AS answers
        FROM ka WHERE creation_date > 1709251200 GROUP BY 1)
SELECT q.day, questions, answers FROM q JOIN a ON q.day = a.day
