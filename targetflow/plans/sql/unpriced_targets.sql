-- Future priced-type rows without any non-NULL matching price, per key.
SELECT l.pillar, l.snapshot, l.customer, l.category_code, l.year, l.period, count(*) AS landing_rows, sum(l.gsv) AS gsv
FROM landing_targets l
WHERE lower(l.product_type) IN ('sellable', 'fg') AND l.target_period > l.snapshot
  AND l.customer IS NOT NULL AND l.customer <> 'VET_EVET'
  AND NOT EXISTS (SELECT 1 FROM product_prices p WHERE p.customer = l.customer AND p.category_code = l.category_code
                  AND p.year = l.year AND p.period = l.period AND p.price IS NOT NULL)
GROUP BY ALL
