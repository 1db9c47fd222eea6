-- Newest run per pillar, ties by greatest run id.
SELECT run_id, pillar, uid, status, status_code, snapshot, insert_dt FROM (
  SELECT *, row_number() OVER (PARTITION BY pillar ORDER BY insert_dt DESC, run_id DESC) AS rn
  FROM run_log WHERE pillar IS NOT NULL AND insert_dt IS NOT NULL
) WHERE rn = 1
