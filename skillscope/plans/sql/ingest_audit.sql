-- Per pull of landed pages: pages, items, distinct ids, repeats, truncation and least quota.
WITH pages AS (
  SELECT 'questions' AS object_type, request_tag, CAST(fetched_at AS DATE) AS pull_date, page, has_more,
         quota_remaining, len(items) AS n, list_transform(items, lambda x: x.question_id) AS ids
  FROM question_pages
  UNION ALL
  SELECT 'answers', request_tag, CAST(fetched_at AS DATE), page, has_more, quota_remaining, len(items),
         list_transform(items, lambda x: x.answer_id)
  FROM answer_pages
), per_page AS (
  SELECT object_type, request_tag, pull_date, count(*) AS pages, sum(n)::BIGINT AS items,
         arg_max(has_more, (page, has_more)) AS truncated, min(quota_remaining) AS min_quota
  FROM pages GROUP BY ALL
), ids AS (
  SELECT object_type, request_tag, pull_date, count(DISTINCT id) AS distinct_ids
  FROM (SELECT object_type, request_tag, pull_date, unnest(ids) AS id FROM pages)
  GROUP BY ALL
)
SELECT p.object_type, p.request_tag, p.pull_date, pages, items, coalesce(distinct_ids, 0) AS distinct_ids,
       items - coalesce(distinct_ids, 0) AS duplicate_items, truncated, min_quota
FROM per_page p LEFT JOIN ids i
  ON p.object_type = i.object_type AND p.request_tag IS NOT DISTINCT FROM i.request_tag AND p.pull_date = i.pull_date
