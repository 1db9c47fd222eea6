-- Readiness of every pillar with a row for the planning period.
SELECT (SELECT CASE WHEN c.p_year IS NULL THEN NULL WHEN c.p_value > 1 THEN printf('%dP%02d', c.p_year, c.p_value - 1) WHEN c.p_value = 1 THEN printf('%dP13', c.p_year - 1) END FROM fiscal_calendar c WHERE c.date = DATE '${as_of}') AS planning_period, sum(is_submit) AS submitted, count(DISTINCT pillar) AS pillars,
       sum(is_submit) = count(DISTINCT pillar) AS ready
FROM submissions WHERE snapshot = (SELECT CASE WHEN c.p_year IS NULL THEN NULL WHEN c.p_value > 1 THEN printf('%dP%02d', c.p_year, c.p_value - 1) WHEN c.p_value = 1 THEN printf('%dP13', c.p_year - 1) END FROM fiscal_calendar c WHERE c.date = DATE '${as_of}') 
