-- Runs without an outcome within 24 hours, as far as the log reaches that long after them.
WITH s AS (
  SELECT r.run_id, r.pillar, r.uid, r.snapshot, r.insert_dt AS started,
         (SELECT min(o.insert_dt) FROM run_log o WHERE coalesce(lower(o.status), '') <> 'running' AND o.uid = r.uid
            AND o.pillar = r.pillar AND o.snapshot = r.snapshot AND o.insert_dt >= r.insert_dt) AS outcome_dt
  FROM run_log r WHERE lower(r.status) = 'running'
)
SELECT * FROM s
WHERE (outcome_dt IS NULL OR outcome_dt > started + INTERVAL 24 HOUR)
  AND started + INTERVAL 24 HOUR < (SELECT max(insert_dt) FROM run_log)
