-- In-scope auxiliary rows with uploaded volume.
SELECT l.pillar, l.customer, l.category_code, l.bag_size, l.animal_species, CAST(l.gsv AS DECIMAL(29,8)) AS gsv, l.product_type,
       l.volume, l.year, l.period, l.target_period, l.insert_time, l.snapshot
FROM landing_targets l
WHERE l.pillar = '${pillar}' AND l.snapshot = '${snapshot}' AND l.target_period > '${snapshot}' AND l.customer IS NOT NULL AND l.customer <> 'VET_EVET' AND lower(l.product_type) = 'ancp'
