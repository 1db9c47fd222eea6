-- Uploads and generations after the latest submission of the same pillar and fiscal period.
WITH a AS (
  SELECT l.pillar, printf('%dP%02d', c.p_year, c.p_value) AS fiscal_period, lower(l.action) AS action, l.create_dt, l.uid
  FROM action_log l JOIN fiscal_calendar c ON c.date = CAST(l.create_dt AS DATE)
  WHERE l.pillar IS NOT NULL AND c.p_year IS NOT NULL AND c.p_value IS NOT NULL
), s AS (
  SELECT pillar, fiscal_period, max(create_dt) AS last_submit FROM a WHERE action = 'submit' GROUP BY ALL
)
SELECT pillar, fiscal_period, last_submit, count(*) AS later_changes, min(create_dt) AS first_change,
       max(create_dt) AS last_change, count(DISTINCT uid) AS users
FROM a JOIN s USING (pillar, fiscal_period)
WHERE action IN ('sa upload', 'mkt upload', 'pdmr generate') AND create_dt > last_submit
GROUP BY pillar, fiscal_period, last_submit
