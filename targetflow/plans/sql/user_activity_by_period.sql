-- Actions and distinct users per fiscal period, pillar and lower-cased action.
SELECT CASE WHEN c.p_year IS NOT NULL AND c.p_value IS NOT NULL THEN printf('%dP%02d', c.p_year, c.p_value) END AS fiscal_period, a.pillar, lower(a.action) AS action, count(*) AS actions, count(DISTINCT a.uid) AS users
FROM action_log a LEFT JOIN fiscal_calendar c ON c.date = CAST(a.create_dt AS DATE)
GROUP BY ALL
