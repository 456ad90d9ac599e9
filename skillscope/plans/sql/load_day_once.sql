-- Days to load into the hourly history for as_of 2024-05-31 with a backlog of three days.
WITH loaded AS (
  SELECT DISTINCT CAST(date AS DATE) AS day FROM trend_responses WHERE timeframe = 'hourly' AND geo = 'CH'
), state AS (
  SELECT count(*) AS n, coalesce(max(day = DATE '2024-05-30'), false) AS has_y FROM loaded
)
SELECT CAST(d AS DATE) AS day FROM state, unnest(generate_series(DATE '2024-05-27', DATE '2024-05-30', INTERVAL 1 DAY)) t(d)
WHERE n = 0
UNION ALL
SELECT DATE '2024-05-30' FROM state WHERE n > 0 AND NOT has_y
