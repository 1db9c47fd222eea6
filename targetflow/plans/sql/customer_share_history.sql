-- Share percent per key beside the same customer and period in the previous snapshot.
WITH k AS (
  SELECT customer, period, snapshot, count(*) AS share_rows,
         CASE WHEN count(DISTINCT percent) = 1 THEN min(percent) END AS percent
  FROM customer_shares
  WHERE customer IS NOT NULL AND period IS NOT NULL AND snapshot IS NOT NULL
  GROUP BY customer, period, snapshot
)
SELECT k.customer, k.period, k.snapshot, k.share_rows, k.percent, p.snapshot AS previous_snapshot,
       p.percent AS previous_percent, k.percent - p.percent AS change
FROM k LEFT JOIN k p ON p.customer = k.customer AND p.period = k.period
     AND p.snapshot = (SELECT max(x.snapshot) FROM k x WHERE x.customer = k.customer AND x.period = k.period
                       AND x.snapshot < k.snapshot)
