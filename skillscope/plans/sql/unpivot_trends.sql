-- Long form of the landed interest responses: kw1 with value1, and kw2 with value2 when set.
SELECT request_id, geo, timeframe, date, kw1 AS technology, value1 AS value, is_partial FROM trend_responses
UNION ALL
SELECT request_id, geo, timeframe, date, kw2, value2, is_partial FROM trend_responses WHERE kw2 IS NOT NULL
