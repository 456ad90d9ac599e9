WITH counted AS (
    SELECT * FROM trend_pair_responses WHERE geo = 'CH'
    QUALIFY run_at = min(run_at) OVER (PARTITION BY CAST(date AS DATE))
), scores AS (
    SELECT date, kw1 AS technology, value1 AS value FROM counted
    UNION ALL
    SELECT date, kw2, value2 FROM counted
)
SELECT date, technology, round_even(avg(value), 0) AS value FROM scores GROUP BY date, technology
