-- include: qa_common
-- Deduplicated questions per UTC creation day.
SELECT CAST(to_timestamp(creation_date) AS DATE) AS day, count(*) AS questions FROM dq GROUP BY 1
