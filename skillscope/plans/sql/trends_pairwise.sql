-- All-time CH pair responses: each keyword's mean score per month, rounded half to even.
WITH c AS (
  SELECT date, kw1 AS technology, value1 AS value FROM trend_responses
  WHERE timeframe = 'all' AND geo = 'CH' AND kw2 IS NOT NULL
  UNION ALL
  SELECT date, kw2, value2 FROM trend_responses
  WHERE timeframe = 'all' AND geo = 'CH' AND kw2 IS NOT NULL
)
SELECT date, technology, CAST(round_even(avg(value), 0) AS DOUBLE) AS value
FROM c WHERE value IS NOT NULL GROUP BY date, technology
