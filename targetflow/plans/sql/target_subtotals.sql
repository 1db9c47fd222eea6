WITH targets AS (SELECT * REPLACE (lower(product_type) AS product_type) FROM published_targets)
SELECT snapshot,
       concat_ws(',', CASE WHEN grouping(pillar) = 0 THEN 'pillar' END, CASE WHEN grouping(product_type) = 0 THEN 'product_type' END,
                 CASE WHEN grouping(animal_species) = 0 THEN 'animal_species' END,
                 CASE WHEN grouping(target_period) = 0 THEN 'target_period' END) AS level,
       pillar, product_type, animal_species, target_period, count(*) AS rows, count(DISTINCT customer) AS customers,
       CAST(sum(gsv) AS DECIMAL(38, 8)) AS gsv, sum(volume) AS volume
FROM targets GROUP BY snapshot, CUBE (pillar, product_type, animal_species, target_period)
