-- include: qa_common
-- Daily mean hourly interest per tracked tag in CH over the staging range, indexed to the tag's peak.
, daily AS (
  SELECT CAST(date AS DATE) AS date, lower(kw1) AS tag, avg(value1) AS g
  FROM trend_responses
  WHERE timeframe = 'hourly' AND geo = 'CH' AND date >= TIMESTAMP '2024-03-01' AND date < TIMESTAMP '2024-05-31'
    AND lower(kw1) IN (SELECT term FROM vocab)
  GROUP BY 1, 2
)
SELECT date, g AS gg_trend_value,
       CASE WHEN max(g) OVER (PARTITION BY tag) = 0 THEN NULL ELSE g / max(g) OVER (PARTITION BY tag) * 100 END
         AS indexed_google_trends, tag
FROM daily
