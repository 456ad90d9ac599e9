-- Every technology text with its rows and distinct jobs, ranked by rows then name.
SELECT technology, rows, jobs,
       CAST(row_number() OVER (ORDER BY rows DESC, technology) AS INTEGER) AS rank
FROM (SELECT technology, count(*) AS rows, count(DISTINCT job_id) AS jobs
      FROM job_postings GROUP BY technology)
