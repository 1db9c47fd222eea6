-- Planning accounts without any action in the fiscal period of the date.
WITH f AS (SELECT CASE WHEN c.p_year IS NOT NULL AND c.p_value IS NOT NULL THEN printf('%dP%02d', c.p_year, c.p_value) END AS code FROM fiscal_calendar c WHERE c.date = DATE '${as_of}'),
labelled AS (
  SELECT a.pillar, a.create_dt, CASE WHEN c.p_year IS NOT NULL AND c.p_value IS NOT NULL THEN printf('%dP%02d', c.p_year, c.p_value) END AS code
  FROM action_log a LEFT JOIN fiscal_calendar c ON c.date = CAST(a.create_dt AS DATE)
),
acc AS (SELECT DISTINCT ka_name AS pillar FROM account_map WHERE type = 1 AND ka_name IS NOT NULL)
SELECT acc.pillar, (SELECT code FROM f) AS fiscal_period,
       (SELECT max(l.create_dt) FROM labelled l WHERE l.pillar = acc.pillar) AS last_action
FROM acc
WHERE NOT EXISTS (SELECT 1 FROM labelled l WHERE l.pillar = acc.pillar AND l.code = (SELECT code FROM f))
