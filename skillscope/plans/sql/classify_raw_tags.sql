-- include: qa_common
-- Main tag of every distinct raw tag on landed questions.
, raw AS (SELECT DISTINCT unnest(tags) AS raw_tag FROM qi)
SELECT raw_tag,
       CASE WHEN contains(raw_tag, 'javascript') THEN 'javascript'
            WHEN contains(raw_tag, 'java') THEN 'java'
            ELSE coalesce((SELECT arg_min(v.term, v.rank) FROM vocab v WHERE contains(raw_tag, v.term)), 'not_in_top_10')
       END AS main_tag
FROM raw WHERE raw_tag IS NOT NULL
