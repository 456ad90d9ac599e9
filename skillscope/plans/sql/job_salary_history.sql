WITH sightings AS (
    SELECT DISTINCT job_id, request_date, salary_lower_bound AS lo, salary_upper_bound AS hi FROM job_postings
), marked AS (
    SELECT *, row_number() OVER w AS n, lag(lo) OVER w AS lo0, lag(hi) OVER w AS hi0
    FROM sightings WINDOW w AS (PARTITION BY job_id ORDER BY request_date, lo, hi)
), numbered AS (
    SELECT *, sum(CASE WHEN n = 1 OR lo IS DISTINCT FROM lo0 OR hi IS DISTINCT FROM hi0 THEN 1 ELSE 0 END)
              OVER (PARTITION BY job_id ORDER BY n) AS period
    FROM marked
)
SELECT job_id, CAST(period AS INTEGER) AS period, min(lo) AS salary_lower_bound, min(hi) AS salary_upper_bound,
       min(request_date) AS first_seen, max(request_date) AS last_seen, count(*) AS fetches
FROM numbered GROUP BY job_id, period
