-- One-row quality summary of the job snapshot log.
SELECT count(*) AS rows,
       count(*) FILTER (WHERE technology = '') AS blank_technology_rows,
       count(DISTINCT technology) AS distinct_technologies,
       count(DISTINCT job_id) AS distinct_jobs,
       count(DISTINCT request_date) AS fetches,
       count(DISTINCT CAST(request_date AS DATE)) AS fetch_days,
       count(*) FILTER (WHERE pub_date IS NULL) AS null_pub_dates
FROM job_postings
