-- Rows, distinct jobs and distinct technologies per fetch of the job feed.
SELECT request_date, count(*) AS rows, count(DISTINCT job_id) AS jobs, count(DISTINCT technology) AS technologies
FROM job_postings GROUP BY request_date
