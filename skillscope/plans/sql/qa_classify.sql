-- include: qa_common
-- Main tag of every raw tag on the refreshed questions of the staging range.
, occ AS (
  SELECT CAST(to_timestamp(creation_date) AS DATE) AS date_stackex, unnest(tags) AS raw
  FROM kq WHERE creation_date >= 1709251200 AND creation_date < 1717113600
), staged AS (
  SELECT raw AS tags, count(*) AS size, date_stackex, 'stackexchange' AS source,
         CASE WHEN contains(raw, 'javascript') THEN 'javascript'
              WHEN contains(raw, 'java') THEN 'java'
              ELSE coalesce((SELECT arg_min(v.term, v.rank) FROM vocab v WHERE contains(raw, v.term)), 'not_in_top_10')
         END AS tag_stackex
  FROM occ WHERE raw IS NOT NULL GROUP BY raw, date_stackex
)
