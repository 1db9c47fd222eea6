-- Every action with the fiscal code of its day and the reason it is quarantined.
SELECT a.action_id, a.pillar, a.action, a.module, a.uid, a.create_dt, CASE WHEN c.p_year IS NOT NULL AND c.p_value IS NOT NULL THEN printf('%dP%02d', c.p_year, c.p_value) END AS fiscal_period,
       CASE WHEN a.create_dt IS NULL THEN 'no_time' WHEN a.pillar IS NULL THEN 'no_pillar' END AS reject_reason
FROM action_log a LEFT JOIN fiscal_calendar c ON c.date = CAST(a.create_dt AS DATE)
