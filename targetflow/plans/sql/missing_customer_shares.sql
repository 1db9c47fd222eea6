-- Future shared-customer periods without a usable share.
SELECT l.snapshot, l.period || 'Y' || right(CAST(l.year AS VARCHAR), 2) AS period_code,
       count(*) AS landing_rows, sum(l.gsv) AS gsv
FROM landing_targets l
WHERE l.pillar = 'VET' AND l.customer = 'VET_EVET' AND l.snapshot IS NOT NULL AND l.target_period > l.snapshot
  AND NOT EXISTS (SELECT 1 FROM customer_shares s WHERE s.customer = 'VET_EVET' AND s.snapshot = l.snapshot
                  AND s.period = l.period || 'Y' || right(CAST(l.year AS VARCHAR), 2) AND s.percent IS NOT NULL)
GROUP BY ALL
