-- Every control row against the planning code of its day.
SELECT i.current_period, i.insert_dt, CASE WHEN c.p_year IS NULL THEN NULL WHEN c.p_value > 1 THEN printf('%dP%02d', c.p_year, c.p_value - 1) WHEN c.p_value = 1 THEN printf('%dP13', c.p_year - 1) END AS planning_period,
       i.current_period = (CASE WHEN c.p_year IS NULL THEN NULL WHEN c.p_value > 1 THEN printf('%dP%02d', c.p_year, c.p_value - 1) WHEN c.p_value = 1 THEN printf('%dP13', c.p_year - 1) END) AS matches
FROM input_control i LEFT JOIN fiscal_calendar c ON c.date = CAST(i.insert_dt AS DATE)
