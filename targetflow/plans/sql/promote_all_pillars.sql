-- Published table with every uploading pillar of the snapshot promoted.
SELECT pillar, customer, category_code, bag_size, animal_species, CAST(gsv AS DECIMAL(29,8)) AS gsv, product_type,
       volume, year, period, target_period, insert_time, snapshot
FROM published_targets t
WHERE t.snapshot IS NULL OR t.snapshot <> '${snapshot}' OR t.pillar IS NULL
   OR t.pillar NOT IN (SELECT pillar FROM landing_targets WHERE snapshot = '${snapshot}' AND pillar IS NOT NULL)
UNION ALL
SELECT l.pillar, l.customer, l.category_code, l.bag_size, l.animal_species, CAST(l.gsv AS DECIMAL(29,8)) AS gsv, l.product_type,
       CASE WHEN p.price = 0 THEN 0.0 ELSE CAST(l.gsv AS DOUBLE) / CAST(p.price AS DOUBLE) END AS volume,
       l.year, l.period, l.target_period, l.insert_time, l.snapshot
FROM landing_targets l
LEFT JOIN product_prices p ON p.customer = l.customer AND p.category_code = l.category_code AND p.year = l.year AND p.period = l.period
WHERE l.pillar IS NOT NULL AND l.snapshot = '${snapshot}' AND l.target_period > '${snapshot}' AND l.customer IS NOT NULL AND l.customer <> 'VET_EVET' AND lower(l.product_type) IN ('sellable', 'fg')
UNION ALL
SELECT l.pillar, l.customer, l.category_code, l.bag_size, l.animal_species, CAST(l.gsv AS DECIMAL(29,8)) AS gsv, l.product_type,
       l.volume, l.year, l.period, l.target_period, l.insert_time, l.snapshot
FROM landing_targets l
WHERE l.pillar IS NOT NULL AND l.snapshot = '${snapshot}' AND l.target_period > '${snapshot}' AND l.customer IS NOT NULL AND l.customer <> 'VET_EVET' AND lower(l.product_type) = 'ancp'
UNION ALL
SELECT l.pillar, 'VET_EVET' AS customer, l.category_code, l.bag_size, l.animal_species,
       CAST(l.gsv * s.percent AS DECIMAL(29,8)) AS gsv, l.product_type,
       CASE WHEN p.price = 0 THEN 0.0 ELSE (CAST(l.gsv AS DOUBLE) / CAST(p.price AS DOUBLE)) * CAST(s.percent AS DOUBLE) END AS volume,
       l.year, l.period, l.target_period, l.insert_time, l.snapshot
FROM landing_targets l
LEFT JOIN product_prices p ON p.customer = l.customer AND p.category_code = l.category_code AND p.year = l.year AND p.period = l.period
LEFT JOIN customer_shares s ON s.customer = 'VET_EVET' AND s.snapshot = '${snapshot}'
     AND s.period = l.period || 'Y' || right(CAST(l.year AS VARCHAR), 2)
WHERE l.pillar = 'VET' AND l.customer = 'VET_EVET' AND l.snapshot = '${snapshot}' AND l.target_period > '${snapshot}'
UNION ALL
SELECT l.pillar, 'VET_EVET 100%' AS customer, l.category_code, l.bag_size, l.animal_species,
       CAST(l.gsv * (1 - s.percent) AS DECIMAL(29,8)) AS gsv, l.product_type,
       CASE WHEN p.price = 0 THEN 0.0 ELSE (CAST(l.gsv AS DOUBLE) / CAST(p.price AS DOUBLE)) * CAST((1 - s.percent) AS DOUBLE) END AS volume,
       l.year, l.period, l.target_period, l.insert_time, l.snapshot
FROM landing_targets l
LEFT JOIN product_prices p ON p.customer = l.customer AND p.category_code = l.category_code AND p.year = l.year AND p.period = l.period
LEFT JOIN customer_shares s ON s.customer = 'VET_EVET' AND s.snapshot = '${snapshot}'
     AND s.period = l.period || 'Y' || right(CAST(l.year AS VARCHAR), 2)
WHERE l.pillar = 'VET' AND l.customer = 'VET_EVET' AND l.snapshot = '${snapshot}' AND l.target_period > '${snapshot}'
