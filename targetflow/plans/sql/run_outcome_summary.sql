-- Runs per pillar, snapshot and lower-cased status.
SELECT pillar, snapshot, lower(status) AS status, count(*) AS runs, max(insert_dt) AS last_dt
FROM run_log GROUP BY ALL
