-- Every action with the fiscal and planning code of its day.
SELECT a.action_id, a.pillar, a.action, a.create_dt,
       CASE WHEN c.p_year IS NOT NULL AND c.p_value IS NOT NULL THEN printf('%dP%02d', c.p_year, c.p_value) END AS fiscal_period,
       CASE WHEN c.p_year IS NULL THEN NULL WHEN c.p_value > 1 THEN printf('%dP%02d', c.p_year, c.p_value - 1) WHEN c.p_value = 1 THEN printf('%dP13', c.p_year - 1) END AS planning_period
FROM action_log a
LEFT JOIN fiscal_calendar c ON c.date = CAST(a.create_dt AS DATE)
