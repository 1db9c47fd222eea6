-- Per pillar and snapshot, how future priced-type rows fare against prices.
WITH r AS (
  SELECT row_number() OVER () AS rid, * FROM landing_targets
  WHERE pillar IS NOT NULL AND snapshot IS NOT NULL AND lower(product_type) IN ('sellable', 'fg')
    AND target_period > snapshot AND customer IS NOT NULL AND customer <> 'VET_EVET'
), m AS (
  SELECT r.rid, r.pillar, r.snapshot, count(p.customer) AS n,
         count(CASE WHEN p.price <> 0 THEN 1 END) AS nz, count(CASE WHEN p.price = 0 THEN 1 END) AS z
  FROM r LEFT JOIN product_prices p ON p.customer = r.customer AND p.category_code = r.category_code
       AND p.year = r.year AND p.period = r.period
  GROUP BY r.rid, r.pillar, r.snapshot
)
SELECT pillar, snapshot, count(*) AS target_rows,
       count(*) FILTER (WHERE nz > 0) AS priced_rows,
       count(*) FILTER (WHERE nz = 0 AND z > 0) AS zero_price_rows,
       count(*) FILTER (WHERE nz = 0 AND z = 0) AS unpriced_rows,
       count(*) FILTER (WHERE n >= 2) AS multi_price_rows
FROM m GROUP BY pillar, snapshot
