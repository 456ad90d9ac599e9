-- All unordered pairs of stored vocabulary entries, the earlier-positioned one first.
WITH v AS (
  SELECT technology, row_number() OVER (ORDER BY import_ts, count DESC, technology) AS pos
  FROM tech_vocabulary WHERE technology IS NOT NULL AND technology <> ''
)
SELECT a.technology AS kw_a, b.technology AS kw_b FROM v a JOIN v b ON a.pos < b.pos
