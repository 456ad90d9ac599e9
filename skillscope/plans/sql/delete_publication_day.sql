SELECT * FROM job_postings WHERE pub_date IS DISTINCT FROM '03.04.2024'
