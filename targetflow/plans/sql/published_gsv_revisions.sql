-- Published gsv per key and snapshot beside the previous snapshot that published the key.
WITH t AS (
  SELECT pillar, customer, target_period, snapshot, count(*) AS rows, CAST(sum(gsv) AS DECIMAL(38,8)) AS gsv
  FROM published_targets WHERE snapshot IS NOT NULL
  GROUP BY pillar, customer, target_period, snapshot
)
SELECT t.pillar, t.customer, t.target_period, t.snapshot, t.rows, t.gsv,
       p.snapshot AS previous_snapshot, p.gsv AS previous_gsv, CAST(t.gsv - p.gsv AS DECIMAL(38,8)) AS gsv_change
FROM t LEFT JOIN t p
  ON p.pillar IS NOT DISTINCT FROM t.pillar AND p.customer IS NOT DISTINCT FROM t.customer
 AND p.target_period IS NOT DISTINCT FROM t.target_period
 AND p.snapshot = (SELECT max(x.snapshot) FROM t x
                   WHERE x.pillar IS NOT DISTINCT FROM t.pillar AND x.customer IS NOT DISTINCT FROM t.customer
                     AND x.target_period IS NOT DISTINCT FROM t.target_period AND x.snapshot < t.snapshot)
