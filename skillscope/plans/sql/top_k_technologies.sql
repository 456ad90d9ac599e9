-- The ten technologies with the most job log rows, '' excluded, ties by name.
SELECT technology, count, CAST(row_number() OVER (ORDER BY count DESC, technology) AS INTEGER) AS rank
FROM (SELECT technology, count(*) AS count FROM job_postings WHERE technology <> '' GROUP BY technology)
ORDER BY count DESC, technology
LIMIT 10
