-- The snapshot log without the fetch day 2024-04-02.
SELECT * FROM job_postings WHERE CAST(request_date AS DATE) <> DATE '2024-04-02'
