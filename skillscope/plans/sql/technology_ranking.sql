-- include: qa_common, qa_classify
, qa AS (
  SELECT tag_stackex AS term, sum(size)::BIGINT AS qa_count FROM staged GROUP BY ALL
), postings AS (
  SELECT DISTINCT lower(technology) AS term, job_id, salary_avg FROM job_postings
  WHERE technology IN (SELECT technology FROM tech_vocabulary WHERE technology <> '')
    AND request_date >= TIMESTAMP '2024-03-01' AND request_date < TIMESTAMP '2024-05-31'
), demand AS (
  SELECT term, count(DISTINCT job_id) AS jobs, avg(salary_avg) AS salary_avg FROM postings GROUP BY term
), counted AS (
  SELECT * FROM trend_pair_responses WHERE geo = 'CH'
  QUALIFY run_at = min(run_at) OVER (PARTITION BY CAST(date AS DATE))
), hourly AS (
  SELECT technology, round_even(avg(value), 0) AS value
  FROM (SELECT date, kw1 AS technology, value1 AS value FROM counted UNION ALL SELECT date, kw2, value2 FROM counted)
  GROUP BY date, technology
), search AS (
  SELECT lower(technology) AS term, avg(value) AS search_score FROM hourly GROUP BY ALL
), figures AS (
  SELECT term, coalesce(qa_count, 0) AS qa_count, coalesce(jobs, 0) AS jobs, salary_avg, search_score
  FROM vocab LEFT JOIN qa USING (term) LEFT JOIN demand USING (term) LEFT JOIN search USING (term)
)
SELECT *, (SELECT 1 + count(*) FROM figures g WHERE g.qa_count > f.qa_count)::INTEGER AS qa_rank,
       (SELECT 1 + count(*) FROM figures g WHERE g.jobs > f.jobs)::INTEGER AS demand_rank,
       CASE WHEN search_score IS NOT NULL
            THEN (SELECT 1 + count(*) FROM figures g WHERE g.search_score > f.search_score)::INTEGER END AS search_rank
FROM figures f
