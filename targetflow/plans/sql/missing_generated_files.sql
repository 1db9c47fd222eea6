-- Planning accounts without a generated file for the planning period of the date.
WITH pp AS (
  SELECT CASE WHEN c.p_year IS NULL THEN NULL WHEN c.p_value > 1 THEN printf('%dP%02d', c.p_year, c.p_value - 1)
              WHEN c.p_value = 1 THEN printf('%dP13', c.p_year - 1) END AS code
  FROM fiscal_calendar c WHERE c.date = DATE '${as_of}'
), acc AS (SELECT DISTINCT ka_name AS pillar FROM account_map WHERE type = 1 AND ka_name IS NOT NULL)
SELECT acc.pillar, (SELECT code FROM pp) AS planning_period,
       CASE WHEN NOT EXISTS (SELECT 1 FROM generated_files g WHERE g.pillar = acc.pillar) THEN 'no_files'
            ELSE 'none_for_period' END AS state,
       (SELECT max(insert_time) FROM generated_files g WHERE g.pillar = acc.pillar) AS last_insert
FROM acc
WHERE NOT EXISTS (
  SELECT 1 FROM generated_files g, pp
  WHERE g.pillar = acc.pillar AND g.p_year = CAST(substr(pp.code, 1, 4) AS INTEGER) AND g.p_period = substr(pp.code, 5)
)
