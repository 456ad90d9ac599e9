-- Lower-cased tracked terms; a term's spelling and position come from its earliest entry.
WITH v AS (
  SELECT technology, lower(technology) AS term,
         row_number() OVER (ORDER BY import_ts, count DESC, technology) AS pos
  FROM tech_vocabulary WHERE technology IS NOT NULL AND technology <> ''
), first AS (
  SELECT term, arg_min(technology, pos) AS technology, min(pos) AS pos FROM v GROUP BY term
)
SELECT term, technology, CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS rank FROM first
