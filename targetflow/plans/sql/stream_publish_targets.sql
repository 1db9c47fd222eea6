WITH code AS (SELECT '^[0-9]{4}P(0[1-9]|1[0-3])$$' AS pattern),
accepted AS (
    SELECT * FROM landing_targets, code
    WHERE pillar IS NOT NULL AND customer IS NOT NULL AND regexp_matches(snapshot, pattern)
      AND regexp_matches(target_period, pattern) AND year = CAST(substr(target_period, 1, 4) AS INTEGER)
      AND period = substr(target_period, 5)),
slices AS (SELECT pillar, snapshot, count(*) AS accepted_rows FROM accepted GROUP BY ALL),
published AS (
    SELECT a.pillar, a.snapshot, a.gsv
    FROM accepted a LEFT JOIN product_prices p
      ON (a.customer, a.category_code, a.year, a.period) = (p.customer, p.category_code, p.year, p.period)
    WHERE a.target_period > a.snapshot AND a.customer <> 'VET_EVET' AND lower(a.product_type) IN ('sellable', 'fg')
    UNION ALL
    SELECT pillar, snapshot, gsv FROM accepted
    WHERE target_period > snapshot AND customer <> 'VET_EVET' AND lower(product_type) = 'ancp'
    UNION ALL
    SELECT a.pillar, a.snapshot, CAST(a.gsv AS DECIMAL(29, 8)) * unnest([s.percent, 1 - s.percent])
    FROM accepted a LEFT JOIN product_prices p
      ON (a.customer, a.category_code, a.year, a.period) = (p.customer, p.category_code, p.year, p.period)
    LEFT JOIN customer_shares s
      ON s.customer = a.customer AND s.snapshot = a.snapshot AND s.period = a.period || 'Y' || substr(CAST(a.year AS VARCHAR), 3)
    WHERE a.target_period > a.snapshot AND a.customer = 'VET_EVET' AND a.pillar = 'VET')
SELECT s.pillar, s.snapshot, any_value(s.accepted_rows) AS accepted_rows, count(p.pillar) AS published_rows,
       CAST(sum(p.gsv) AS DECIMAL(38, 8)) AS published_gsv
FROM slices s LEFT JOIN published p USING (pillar, snapshot)
GROUP BY s.pillar, s.snapshot
