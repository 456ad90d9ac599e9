-- include: warehouse_common
-- The warehouse rows with gaps carried forward within each tag.
, filled AS (
  SELECT date, tag,
    last_value(gg_trend_value IGNORE NULLS) OVER w AS gg_trend_value,
    last_value(indexed_google_trends IGNORE NULLS) OVER w AS indexed_google_trends,
    last_value(count_swissdevjobs IGNORE NULLS) OVER w AS count_swissdevjobs,
    last_value(indexed_swissdevjobs IGNORE NULLS) OVER w AS indexed_swissdevjobs,
    last_value(salary_avg IGNORE NULLS) OVER w AS salary_avg,
    last_value(count_stackex IGNORE NULLS) OVER w AS count_stackex,
    last_value(indexed_stackex IGNORE NULLS) OVER w AS indexed_stackex
  FROM merged
  WINDOW w AS (PARTITION BY tag ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, (indexed_google_trends + indexed_swissdevjobs + indexed_stackex) / 3 AS avg_indexed FROM filled
