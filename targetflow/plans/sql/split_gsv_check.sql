-- Split conservation per target period and share code, with the first problem found.
WITH r AS (
  SELECT target_period, period || 'Y' || right(CAST(year AS VARCHAR), 2) AS period_code, gsv
  FROM landing_targets
  WHERE pillar = 'VET' AND customer = 'VET_EVET' AND snapshot = '${snapshot}' AND target_period > '${snapshot}'
), s AS (
  SELECT period, percent FROM customer_shares WHERE customer = 'VET_EVET' AND snapshot = '${snapshot}'
), g AS (
  SELECT target_period, period_code, count(*) AS landing_rows, CAST(sum(gsv) AS DECIMAL(38,2)) AS gsv
  FROM r GROUP BY target_period, period_code
)
SELECT g.target_period, g.period_code, g.landing_rows,
       (SELECT count(*) FROM s WHERE s.period = g.period_code) AS share_rows,
       g.gsv,
       (SELECT CAST(sum(r.gsv * s.percent) AS DECIMAL(38,8)) FROM r JOIN s ON s.period = r.period_code
         WHERE r.target_period IS NOT DISTINCT FROM g.target_period AND r.period_code = g.period_code) AS kept_gsv,
       (SELECT CAST(sum(r.gsv * (1 - s.percent)) AS DECIMAL(38,8)) FROM r JOIN s ON s.period = r.period_code
         WHERE r.target_period IS NOT DISTINCT FROM g.target_period AND r.period_code = g.period_code) AS rest_gsv,
       CASE WHEN (SELECT count(s.percent) FROM s WHERE s.period = g.period_code) = 0 THEN 'no_share'
            WHEN (SELECT count(*) FROM s WHERE s.period = g.period_code) >= 2 THEN 'several_shares'
            WHEN EXISTS (SELECT 1 FROM s WHERE s.period = g.period_code AND (s.percent < 0 OR s.percent > 1))
              THEN 'percent_out_of_range' END AS problem
FROM g
