-- Missing days between the first and last date, bad period rows, dates listed twice.
WITH bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM fiscal_calendar),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM bounds WHERE lo IS NOT NULL
)
SELECT day, 'missing' AS issue FROM days
WHERE NOT EXISTS (SELECT 1 FROM fiscal_calendar c WHERE c.date = days.day)
UNION ALL
SELECT DISTINCT date, 'bad_period' FROM fiscal_calendar
WHERE p_year IS NULL OR p_value IS NULL OR p_value < 1 OR p_value > 13
UNION ALL
SELECT date, 'duplicate' FROM fiscal_calendar GROUP BY date HAVING count(*) > 1
