-- include: qa_common, qa_classify
-- Daily count of tracked main tags (tag occurrences) and index to each tag's peak.
, daily AS (
  SELECT date_stackex, tag_stackex, sum(size)::BIGINT AS count_stackex, min(source) AS source
  FROM staged WHERE tag_stackex IN (SELECT term FROM vocab) GROUP BY ALL
)
SELECT date_stackex, tag_stackex, count_stackex,
       count_stackex / max(count_stackex) OVER (PARTITION BY tag_stackex) * 100 AS indexed_stackex, source
FROM daily
