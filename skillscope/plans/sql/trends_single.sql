-- All-time CH single-keyword series of stored technologies, as landed.
SELECT date, kw1 AS technology, CAST(value1 AS DOUBLE) AS value FROM trend_responses
WHERE timeframe = 'all' AND geo = 'CH' AND kw2 IS NULL
  AND kw1 IN (SELECT technology FROM tech_vocabulary)
