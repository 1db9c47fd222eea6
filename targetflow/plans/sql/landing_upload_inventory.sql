-- Landing uploads per pillar and snapshot.
SELECT pillar, snapshot, count(*) AS rows, count(*) FILTER (WHERE target_period > snapshot) AS future_rows,
       count(DISTINCT customer) AS customers, sum(gsv) AS gsv, min(insert_time) AS first_insert,
       max(insert_time) AS last_insert
FROM landing_targets GROUP BY ALL
