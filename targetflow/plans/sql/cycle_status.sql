-- Uploads, published targets, runs, files and submission of every planning account and snapshot.
WITH k AS (
  SELECT a.pillar, s.snapshot FROM (SELECT DISTINCT ka_name AS pillar FROM account_map WHERE type = 1) a
  CROSS JOIN (SELECT snapshot FROM landing_targets UNION SELECT snapshot FROM published_targets
              UNION SELECT snapshot FROM run_log UNION SELECT snapshot FROM submissions) s
  WHERE s.snapshot IS NOT NULL
)
SELECT k.pillar, k.snapshot,
  (SELECT count(*) FROM landing_targets t WHERE t.pillar = k.pillar AND t.snapshot = k.snapshot
     AND t.target_period > t.snapshot) AS uploaded_rows,
  (SELECT max(insert_time) FROM landing_targets t WHERE t.pillar = k.pillar AND t.snapshot = k.snapshot
     AND t.target_period > t.snapshot) AS last_upload,
  (SELECT count(*) FROM published_targets t WHERE t.pillar = k.pillar AND t.snapshot = k.snapshot) AS published_rows,
  (SELECT CAST(sum(gsv) AS DECIMAL(38,8)) FROM published_targets t
    WHERE t.pillar = k.pillar AND t.snapshot = k.snapshot) AS published_gsv,
  (SELECT count(*) FROM run_log t WHERE t.pillar = k.pillar AND t.snapshot = k.snapshot
     AND lower(status) = 'running') AS running_runs,
  (SELECT count(*) FROM run_log t WHERE t.pillar = k.pillar AND t.snapshot = k.snapshot
     AND lower(status) = 'completed') AS completed_runs,
  (SELECT count(*) FROM generated_files t WHERE t.pillar = k.pillar
     AND CAST(t.p_year AS VARCHAR) || t.p_period = k.snapshot) AS files,
  EXISTS (SELECT 1 FROM submissions t WHERE t.pillar = k.pillar AND t.snapshot = k.snapshot AND is_submit = 1) AS submitted
FROM k
