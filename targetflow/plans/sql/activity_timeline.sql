-- Per account, the ordered list of planning-period runs and submissions.
WITH e AS (
  SELECT pillar, status AS message, insert_dt AS date, uid, CAST(status_code AS VARCHAR) AS status_code
  FROM run_log WHERE snapshot = (SELECT CASE WHEN c.p_year IS NULL THEN NULL WHEN c.p_value > 1 THEN printf('%dP%02d', c.p_year, c.p_value - 1) WHEN c.p_value = 1 THEN printf('%dP13', c.p_year - 1) END FROM fiscal_calendar c WHERE c.date = DATE '${as_of}')
  UNION ALL
  SELECT pillar, 'submit', create_dt, uid, '' FROM action_log WHERE lower(action) = 'submit' AND lower(module) = 'pdmr'
)
SELECT pillar, list({'message': message, 'date': date, 'pillar': pillar, 'uid': uid, 'status_code': status_code}
                    ORDER BY date NULLS FIRST, message NULLS FIRST, uid NULLS FIRST, status_code NULLS FIRST) AS entries
FROM e GROUP BY pillar
