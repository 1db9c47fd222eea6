-- Published gsv and volume per pillar, customer and target period in two snapshots.
WITH a AS (
  SELECT pillar, customer, target_period, sum(gsv) AS g, sum(volume) AS v FROM published_targets
  WHERE snapshot = '${snapshot_a}' GROUP BY ALL
), b AS (
  SELECT pillar, customer, target_period, sum(gsv) AS g, sum(volume) AS v FROM published_targets
  WHERE snapshot = '${snapshot_b}' GROUP BY ALL
)
SELECT coalesce(a.pillar, b.pillar) AS pillar, coalesce(a.customer, b.customer) AS customer,
       coalesce(a.target_period, b.target_period) AS target_period,
       CAST(a.g AS DECIMAL(38,8)) AS gsv_a, a.v AS volume_a, CAST(b.g AS DECIMAL(38,8)) AS gsv_b, b.v AS volume_b,
       CAST(coalesce(b.g, 0) - coalesce(a.g, 0) AS DECIMAL(38,8)) AS gsv_change
FROM a FULL OUTER JOIN b ON a.pillar IS NOT DISTINCT FROM b.pillar AND a.customer IS NOT DISTINCT FROM b.customer
     AND a.target_period IS NOT DISTINCT FROM b.target_period
