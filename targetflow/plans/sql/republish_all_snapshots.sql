-- Rows, gsv and volume of every uploaded slice before and after promoting it anew.
WITH l AS (
  SELECT l.*, p.price FROM landing_targets l
  LEFT JOIN product_prices p ON p.customer = l.customer AND p.category_code = l.category_code
    AND p.year = l.year AND p.period = l.period AND (lower(l.product_type) <> 'ancp' OR l.customer = 'VET_EVET')
  WHERE l.target_period > l.snapshot
), n AS (
  SELECT pillar, snapshot, CAST(gsv AS DECIMAL(29,8)) AS gsv,
         CASE WHEN lower(product_type) = 'ancp' THEN volume WHEN price = 0 THEN 0.0
              ELSE CAST(gsv AS DOUBLE) / CAST(price AS DOUBLE) END AS volume
  FROM l WHERE customer <> 'VET_EVET' AND lower(product_type) IN ('sellable', 'fg', 'ancp')
  UNION ALL
  SELECT l.pillar, l.snapshot, CAST(l.gsv * CASE h.part WHEN 0 THEN s.percent ELSE 1 - s.percent END AS DECIMAL(29,8)),
         CASE WHEN l.price = 0 THEN 0.0 ELSE CAST(l.gsv AS DOUBLE) / CAST(l.price AS DOUBLE)
              * CAST(CASE h.part WHEN 0 THEN s.percent ELSE 1 - s.percent END AS DOUBLE) END
  FROM l LEFT JOIN customer_shares s ON s.customer = 'VET_EVET' AND s.snapshot = l.snapshot
    AND s.period = l.period || 'Y' || right(CAST(l.year AS VARCHAR), 2)
  CROSS JOIN (VALUES (0), (1)) h(part)
  WHERE l.pillar = 'VET' AND l.customer = 'VET_EVET'
), a AS (
  SELECT pillar, snapshot, count(*) AS k, CAST(sum(gsv) AS DECIMAL(38,8)) AS gsv, sum(volume) AS volume
  FROM n GROUP BY ALL
), b AS (
  SELECT pillar, snapshot, count(*) AS k, CAST(sum(gsv) AS DECIMAL(38,8)) AS gsv, sum(volume) AS volume
  FROM published_targets GROUP BY ALL
), t AS (
  SELECT DISTINCT pillar, snapshot FROM landing_targets WHERE pillar IS NOT NULL AND snapshot IS NOT NULL
)
SELECT t.pillar, t.snapshot, coalesce(b.k, 0) AS old_rows, coalesce(a.k, 0) AS new_rows, b.gsv AS old_gsv,
       a.gsv AS new_gsv, b.volume AS old_volume, a.volume AS new_volume
FROM t LEFT JOIN a USING (pillar, snapshot) LEFT JOIN b USING (pillar, snapshot)
