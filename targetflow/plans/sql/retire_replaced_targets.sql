-- Rows that a later upload of the same target replaced, and copies within its latest upload.
WITH r AS (
  SELECT *, customer IS NOT NULL AND snapshot IS NOT NULL AS named,
         rank() OVER (PARTITION BY pillar, customer, category_code, bag_size, animal_species, lower(product_type), year,
                      period, target_period, snapshot ORDER BY insert_time DESC NULLS LAST) AS age,
         row_number() OVER (PARTITION BY pillar, customer, category_code, bag_size, animal_species, lower(product_type), year,
                            period, target_period, snapshot, insert_time, gsv, volume) AS copy
  FROM landing_targets
)
SELECT pillar, snapshot, count(*) AS old_rows, count(*) FILTER (named AND age > 1) AS replaced_rows,
       count(*) FILTER (named AND age = 1 AND copy > 1) AS repeated_rows,
       count(*) FILTER (NOT named OR (age = 1 AND copy = 1)) AS new_rows, sum(gsv) AS old_gsv,
       sum(gsv) FILTER (NOT named OR (age = 1 AND copy = 1)) AS new_gsv
FROM r GROUP BY pillar, snapshot
