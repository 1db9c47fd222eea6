-- Uploaded against published gsv of one slice, per lower-cased product type.
WITH up AS (
  SELECT lower(product_type) AS pt, count(*) AS n, sum(gsv) AS g FROM landing_targets
  WHERE pillar = '${pillar}' AND snapshot = '${snapshot}' AND target_period > '${snapshot}' GROUP BY 1
), pub AS (
  SELECT lower(product_type) AS pt, count(*) AS n, sum(gsv) AS g FROM published_targets
  WHERE pillar = '${pillar}' AND snapshot = '${snapshot}' GROUP BY 1
)
SELECT coalesce(up.pt, pub.pt) AS product_type,
       coalesce(up.n, 0) AS landing_rows, CAST(coalesce(up.g, 0) AS DECIMAL(38,8)) AS landing_gsv,
       coalesce(pub.n, 0) AS published_rows, CAST(coalesce(pub.g, 0) AS DECIMAL(38,8)) AS published_gsv,
       CAST(coalesce(pub.g, 0) - coalesce(up.g, 0) AS DECIMAL(38,8)) AS difference
FROM up FULL OUTER JOIN pub ON up.pt IS NOT DISTINCT FROM pub.pt
