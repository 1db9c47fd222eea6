-- For every future target key without a price, the latest earlier price of its customer and category.
WITH k AS (
  SELECT customer, category_code, year, period, count(*) AS target_rows FROM landing_targets
  WHERE target_period > snapshot
    AND ((customer <> 'VET_EVET' AND lower(product_type) IN ('sellable', 'fg'))
         OR (pillar = 'VET' AND customer = 'VET_EVET'))
    AND category_code IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
  GROUP BY ALL
), m AS (
  SELECT k.*, (SELECT count(*) FROM product_prices p WHERE p.customer = k.customer
                AND p.category_code = k.category_code AND p.year = k.year AND p.period = k.period) AS null_price_rows
  FROM k WHERE NOT EXISTS (SELECT 1 FROM product_prices p WHERE p.customer = k.customer AND p.price IS NOT NULL
                             AND p.category_code = k.category_code AND p.year = k.year AND p.period = k.period)
), c AS (
  SELECT m.*, p.price, p.year AS source_year, p.period AS source_period,
         row_number() OVER (PARTITION BY m.customer, m.category_code, m.year, m.period
                            ORDER BY p.year DESC NULLS LAST, p.period DESC NULLS LAST, p.price DESC NULLS LAST) AS place
  FROM m LEFT JOIN product_prices p ON p.customer = m.customer AND p.category_code = m.category_code AND p.price > 0
    AND (p.year < m.year OR (p.year = m.year AND p.period < m.period))
)
SELECT customer, category_code, year, period, price, source_year, source_period, null_price_rows, target_rows
FROM c WHERE place = 1
