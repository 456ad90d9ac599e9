-- Daily distinct postings, mean salary and index to the tag's peak, for tracked technologies.
WITH rows AS (
  SELECT DISTINCT job_id, lower(technology) AS tag, salary_avg, CAST(request_date AS DATE) AS day
  FROM job_postings
  WHERE technology IN (SELECT technology FROM tech_vocabulary WHERE technology <> '')
    AND request_date >= TIMESTAMP '2024-03-01' AND request_date < TIMESTAMP '2024-05-31'
), daily AS (
  SELECT day, tag, count(*) AS c, avg(salary_avg) AS salary_avg FROM rows GROUP BY day, tag
)
SELECT day AS date_swissdevjobs, tag AS tag_swissdevjobs, c AS count_swissdevjobs,
       c / max(c) OVER (PARTITION BY tag) * 100 AS indexed_swissdevjobs,
       salary_avg, 'swissdevjobs' AS source
FROM daily
