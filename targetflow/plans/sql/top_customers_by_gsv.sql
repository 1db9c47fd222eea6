-- Ten customers with the largest published gsv per pillar and snapshot.
SELECT pillar, snapshot, CAST(rank AS INTEGER) AS rank, customer, gsv FROM (
  SELECT *, row_number() OVER (PARTITION BY pillar, snapshot ORDER BY gsv DESC NULLS LAST, customer) AS rank FROM (
    SELECT pillar, snapshot, customer, CAST(sum(gsv) AS DECIMAL(38,8)) AS gsv FROM published_targets
    WHERE pillar IS NOT NULL AND snapshot IS NOT NULL AND customer IS NOT NULL GROUP BY ALL
  )
) WHERE rank <= 10
