-- Landing rows present more than once, identical in all columns.
SELECT pillar, customer, category_code, bag_size, animal_species, gsv, product_type, volume, year, period,
       target_period, insert_time, snapshot, count(*) AS copies
FROM landing_targets GROUP BY ALL HAVING count(*) > 1
