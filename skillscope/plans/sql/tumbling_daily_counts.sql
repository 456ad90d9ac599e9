-- Distinct questions per raw tag in one-day UTC windows of creation time.
WITH t AS (
  SELECT i.question_id, i.creation_date, unnest(i.tags) AS tag
  FROM (SELECT unnest(items) AS i FROM question_pages)
)
SELECT to_timestamp((creation_date // 86400) * 86400) AS window_start,
       to_timestamp((creation_date // 86400) * 86400 + 86400) AS window_end,
       tag, count(DISTINCT question_id) AS questions
FROM t WHERE tag IS NOT NULL AND creation_date IS NOT NULL GROUP BY 1, 2, 3
