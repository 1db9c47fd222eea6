-- In-scope sellable and finished-goods rows with volume from price.
SELECT l.pillar, l.customer, l.category_code, l.bag_size, l.animal_species, CAST(l.gsv AS DECIMAL(29,8)) AS gsv, l.product_type,
       CASE WHEN p.price = 0 THEN 0.0 ELSE CAST(l.gsv AS DOUBLE) / CAST(p.price AS DOUBLE) END AS volume,
       l.year, l.period, l.target_period, l.insert_time, l.snapshot
FROM landing_targets l
LEFT JOIN product_prices p ON p.customer = l.customer AND p.category_code = l.category_code AND p.year = l.year AND p.period = l.period
WHERE l.pillar = '${pillar}' AND l.snapshot = '${snapshot}' AND l.target_period > '${snapshot}' AND l.customer IS NOT NULL AND l.customer <> 'VET_EVET' AND lower(l.product_type) IN ('sellable', 'fg')
