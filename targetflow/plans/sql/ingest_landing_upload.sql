-- Landing rows with the first reason that rejects them.
SELECT *, CASE
    WHEN pillar IS NULL OR customer IS NULL OR snapshot IS NULL THEN 'missing_key'
    WHEN NOT regexp_full_match(snapshot, '[0-9]{4}P(0[1-9]|1[0-3])') THEN 'bad_snapshot'
    WHEN target_period IS NULL OR NOT regexp_full_match(target_period, '[0-9]{4}P(0[1-9]|1[0-3])') THEN 'bad_target_period'
    WHEN year IS NULL OR period IS NULL OR year <> CAST(substr(target_period, 1, 4) AS INTEGER)
         OR period <> 'P' || substr(target_period, 6, 2) THEN 'period_mismatch'
  END AS reject_reason
FROM landing_targets
