-- include: qa_common, qa_classify
-- The three staged signals and their left join onto trends.
, qa_daily AS (
  SELECT date_stackex, tag_stackex, sum(size)::BIGINT AS count_stackex FROM staged
  WHERE tag_stackex IN (SELECT term FROM vocab) GROUP BY ALL
), qa_idx AS (
  SELECT date_stackex, tag_stackex, count_stackex,
         count_stackex / max(count_stackex) OVER (PARTITION BY tag_stackex) * 100 AS indexed_stackex FROM qa_daily
), job_rows AS (
  SELECT DISTINCT job_id, lower(technology) AS tag, salary_avg, CAST(request_date AS DATE) AS day
  FROM job_postings
  WHERE technology IN (SELECT technology FROM tech_vocabulary WHERE technology <> '')
    AND request_date >= TIMESTAMP '2024-03-01' AND request_date < TIMESTAMP '2024-05-31'
), job_daily AS (
  SELECT day, tag, count(*) AS c, avg(salary_avg) AS salary_avg FROM job_rows GROUP BY day, tag
), job_idx AS (
  SELECT day, tag, c AS count_swissdevjobs, c / max(c) OVER (PARTITION BY tag) * 100 AS indexed_swissdevjobs, salary_avg
  FROM job_daily
), tr_daily AS (
  SELECT CAST(date AS DATE) AS date, lower(kw1) AS tag, avg(value1) AS g
  FROM trend_responses
  WHERE timeframe = 'hourly' AND geo = 'CH' AND date >= TIMESTAMP '2024-03-01' AND date < TIMESTAMP '2024-05-31'
    AND lower(kw1) IN (SELECT term FROM vocab)
  GROUP BY 1, 2
), tr AS (
  SELECT date, tag, g AS gg_trend_value,
         CASE WHEN max(g) OVER (PARTITION BY tag) = 0 THEN NULL ELSE g / max(g) OVER (PARTITION BY tag) * 100 END
           AS indexed_google_trends
  FROM tr_daily
), merged AS (
  SELECT tr.date, tr.tag, gg_trend_value, indexed_google_trends, count_swissdevjobs, indexed_swissdevjobs,
         salary_avg, count_stackex, indexed_stackex, v.rank
  FROM tr LEFT JOIN job_idx j ON j.day = tr.date AND j.tag = tr.tag
          LEFT JOIN qa_idx q ON q.date_stackex = tr.date AND q.tag_stackex = tr.tag
          LEFT JOIN vocab v ON v.term = tr.tag
)
