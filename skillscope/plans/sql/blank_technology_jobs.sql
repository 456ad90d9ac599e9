-- Jobs with an empty technology item, per fetch day.
SELECT job_id, CAST(request_date AS DATE) AS day, count(*) AS rows
FROM job_postings WHERE technology = '' GROUP BY 1, 2
