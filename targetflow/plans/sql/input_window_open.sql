-- Newest input control period against the planning period of the date.
WITH pp AS (
  SELECT CASE WHEN c.p_year IS NULL THEN NULL WHEN c.p_value > 1 THEN printf('%dP%02d', c.p_year, c.p_value - 1) WHEN c.p_value = 1 THEN printf('%dP13', c.p_year - 1) END AS planning FROM fiscal_calendar c WHERE c.date = DATE '${as_of}'
), ctl AS (
  SELECT current_period FROM input_control WHERE insert_dt IS NOT NULL
  ORDER BY insert_dt DESC, current_period DESC NULLS LAST LIMIT 1
)
SELECT ctl.current_period AS control_period, pp.planning AS planning_period,
       ctl.current_period IS NOT DISTINCT FROM pp.planning AS is_open
FROM ctl, pp
