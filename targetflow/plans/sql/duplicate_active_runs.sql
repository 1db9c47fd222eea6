-- Keys with more than one running row.
SELECT pillar, uid, snapshot, count(*) AS running_rows, min(insert_dt) AS first_dt, max(insert_dt) AS last_dt
FROM run_log WHERE lower(status) = 'running' GROUP BY ALL HAVING count(*) >= 2
