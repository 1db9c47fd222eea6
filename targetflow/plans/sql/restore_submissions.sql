-- Submission flags as logged submissions should have set them.
WITH g AS (
  SELECT a.pillar, CASE WHEN c.p_value > 1 THEN printf('%dP%02d', c.p_year, c.p_value - 1)
                        WHEN c.p_value = 1 THEN printf('%dP13', c.p_year - 1) END AS snapshot, a.create_dt
  FROM action_log a JOIN fiscal_calendar c ON c.date = CAST(a.create_dt AS DATE)
  WHERE lower(a.action) = 'submit' AND lower(a.module) = 'pdmr' AND a.pillar IS NOT NULL AND c.p_year IS NOT NULL
), e AS (
  SELECT s.*, (SELECT count(*) FROM g WHERE g.pillar = s.pillar AND g.snapshot = s.snapshot) AS logged,
         (SELECT max(create_dt) FROM g WHERE g.pillar = s.pillar AND g.snapshot = s.snapshot) AS last_logged
  FROM submissions s
)
SELECT pillar, snapshot, CASE WHEN logged > 0 THEN 1 ELSE is_submit END AS is_submit, is_submit AS old_is_submit,
       logged, last_logged,
       CASE WHEN logged > 0 AND is_submit IS DISTINCT FROM 1 THEN 'set'
            WHEN logged = 0 AND is_submit = 1 THEN 'unlogged' ELSE 'unchanged' END AS state
FROM e
UNION ALL
SELECT pillar, snapshot, 1, NULL, count(*), max(create_dt), 'added' FROM g
WHERE snapshot IS NOT NULL AND NOT EXISTS (SELECT 1 FROM submissions s WHERE s.pillar = g.pillar AND s.snapshot = g.snapshot)
GROUP BY pillar, snapshot
