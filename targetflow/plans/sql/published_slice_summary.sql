-- Published totals per pillar, snapshot and target period.
SELECT pillar, snapshot, target_period, count(*) AS rows, count(DISTINCT customer) AS customers,
       CAST(sum(gsv) AS DECIMAL(38,8)) AS gsv, sum(volume) AS volume
FROM published_targets GROUP BY ALL
