WITH log AS (
    SELECT a.pillar, printf('%dP%02d', c.p_year, c.p_value) AS fiscal_period, lower(a.action) AS action, a.create_dt
    FROM action_log a JOIN fiscal_calendar c ON c.date = CAST(a.create_dt AS DATE)
    WHERE a.pillar IS NOT NULL AND c.p_year IS NOT NULL AND c.p_value IS NOT NULL),
uploads AS (SELECT pillar, fiscal_period, min(create_dt) AS at FROM log WHERE action IN ('sa upload', 'mkt upload') GROUP BY ALL),
generations AS (
    SELECT l.pillar, l.fiscal_period, min(l.create_dt) AS at FROM log l JOIN uploads u USING (pillar, fiscal_period)
    WHERE l.action = 'pdmr generate' AND l.create_dt > u.at GROUP BY ALL)
SELECT l.pillar, l.fiscal_period, u.at AS first_upload, g.at AS first_generation,
       count(*) FILTER (l.action = 'pdmr generate' AND (u.at IS NULL OR l.create_dt <= u.at)) AS early_generations,
       count(*) FILTER (l.action = 'submit' AND (g.at IS NULL OR l.create_dt <= g.at)) AS early_submissions
FROM log l LEFT JOIN uploads u USING (pillar, fiscal_period) LEFT JOIN generations g USING (pillar, fiscal_period)
GROUP BY ALL HAVING early_generations > 0 OR early_submissions > 0
