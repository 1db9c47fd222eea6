-- Price keys held by two or more rows.
SELECT customer, category_code, year, period, count(*) AS price_rows, count(DISTINCT price) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price
FROM product_prices
WHERE customer IS NOT NULL AND category_code IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
