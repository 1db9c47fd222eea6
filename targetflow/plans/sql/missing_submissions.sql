-- Planning accounts not submitted for the planning period.
WITH acc AS (SELECT DISTINCT ka_name AS pillar FROM account_map WHERE type = 1 AND ka_name IS NOT NULL),
pp AS (SELECT CASE WHEN c.p_year IS NULL THEN NULL WHEN c.p_value > 1 THEN printf('%dP%02d', c.p_year, c.p_value - 1) WHEN c.p_value = 1 THEN printf('%dP13', c.p_year - 1) END FROM fiscal_calendar c WHERE c.date = DATE '${as_of}')
SELECT acc.pillar, (SELECT * FROM pp) AS planning_period,
       CASE WHEN EXISTS (SELECT 1 FROM submissions s WHERE s.pillar = acc.pillar AND s.snapshot = (SELECT * FROM pp))
            THEN 'not_submitted' ELSE 'no_row' END AS state
FROM acc
WHERE NOT EXISTS (SELECT 1 FROM submissions s WHERE s.pillar = acc.pillar AND s.snapshot = (SELECT * FROM pp)
                  AND s.is_submit = 1)
