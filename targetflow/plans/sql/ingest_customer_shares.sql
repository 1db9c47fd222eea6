-- Share rows with the first reason that rejects them.
SELECT *, CASE
    WHEN customer IS NULL OR period IS NULL OR snapshot IS NULL THEN 'missing_key'
    WHEN NOT regexp_full_match(period, 'P(0[1-9]|1[0-3])Y[0-9]{2}') THEN 'bad_period'
    WHEN NOT regexp_full_match(snapshot, '[0-9]{4}P(0[1-9]|1[0-3])') THEN 'bad_snapshot'
    WHEN percent IS NULL OR percent < 0 OR percent > 1 THEN 'bad_percent'
  END AS reject_reason
FROM customer_shares
