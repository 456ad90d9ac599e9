-- Stored vocabulary plus the current top ten it lacks, stamped with the run time (2024-05-31 UTC).
WITH top AS (
  SELECT technology, count(*) AS count FROM job_postings WHERE technology <> ''
  GROUP BY technology ORDER BY count DESC, technology LIMIT 10
), latest AS (SELECT max(import_ts) AS m FROM tech_vocabulary)
SELECT technology, import_ts, count FROM tech_vocabulary
UNION ALL
SELECT technology,
       CASE WHEN m IS NULL OR TIMESTAMPTZ '2024-05-31 00:00:00+00' > m THEN TIMESTAMPTZ '2024-05-31 00:00:00+00'
            ELSE m + INTERVAL 1 MICROSECOND END,
       count
FROM top, latest WHERE technology NOT IN (SELECT technology FROM tech_vocabulary)
