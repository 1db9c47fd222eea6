-- Published table with one customer's slice replaced by its future landing rows.
SELECT pillar, customer, category_code, bag_size, animal_species, CAST(gsv AS DECIMAL(29,8)) AS gsv, product_type,
       volume, year, period, target_period, insert_time, snapshot
FROM published_targets
WHERE pillar IS NULL OR customer IS NULL OR snapshot IS NULL
   OR NOT (pillar = '${pillar}' AND customer = '${customer}' AND snapshot = '${snapshot}')
UNION ALL
SELECT l.pillar, l.customer, l.category_code, l.bag_size, l.animal_species, CAST(l.gsv AS DECIMAL(29,8)) AS gsv, l.product_type,
       l.volume, l.year, l.period, l.target_period, l.insert_time, l.snapshot
FROM landing_targets l
WHERE l.pillar = '${pillar}' AND l.customer = '${customer}' AND l.snapshot = '${snapshot}' AND l.target_period > '${snapshot}'
