-- Fiscal code and planning (previous) code of every calendar date.
SELECT c.date,
       CASE WHEN c.p_year IS NOT NULL AND c.p_value IS NOT NULL THEN printf('%dP%02d', c.p_year, c.p_value) END AS fiscal_period,
       CASE WHEN c.p_year IS NULL THEN NULL WHEN c.p_value > 1 THEN printf('%dP%02d', c.p_year, c.p_value - 1) WHEN c.p_value = 1 THEN printf('%dP13', c.p_year - 1) END AS planning_period
FROM fiscal_calendar c
