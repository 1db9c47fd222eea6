-- Price rows with the first reason that rejects them.
SELECT *, CASE
    WHEN customer IS NULL OR category_code IS NULL OR year IS NULL OR period IS NULL THEN 'missing_key'
    WHEN NOT regexp_full_match(period, 'P(0[1-9]|1[0-3])') THEN 'bad_period'
    WHEN price IS NULL OR price < 0 THEN 'bad_price'
  END AS reject_reason
FROM product_prices
