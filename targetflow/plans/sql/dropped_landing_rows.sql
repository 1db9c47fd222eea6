-- Landing rows of the slice that promotion leaves out, with the reason.
SELECT * FROM (
  SELECT pillar, customer, category_code, bag_size, animal_species, gsv, product_type, volume, year, period,
         target_period, insert_time, snapshot,
         CASE WHEN target_period IS NULL OR target_period <= '${snapshot}' THEN 'not_future'
              WHEN customer IS NULL THEN 'no_customer'
              WHEN customer = 'VET_EVET' AND '${pillar}' <> 'VET' THEN 'split_customer'
              WHEN customer = 'VET_EVET' THEN NULL
              WHEN product_type IS NULL OR lower(product_type) NOT IN ('sellable', 'fg', 'ancp') THEN 'other_type'
         END AS reason
  FROM landing_targets WHERE pillar = '${pillar}' AND snapshot = '${snapshot}'
) WHERE reason IS NOT NULL
