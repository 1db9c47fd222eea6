-- Latest time of each milestone per planning account.
WITH acc AS (SELECT DISTINCT ka_name AS pillar FROM account_map WHERE type = 1)
SELECT acc.pillar,
  (SELECT max(create_dt) FROM action_log a WHERE a.pillar = acc.pillar AND lower(a.action) = 'sa upload') AS sa_upload,
  (SELECT max(create_dt) FROM action_log a WHERE a.pillar = acc.pillar AND lower(a.action) = 'mkt upload') AS mkt_upload,
  (SELECT max(create_dt) FROM action_log a WHERE a.pillar = acc.pillar AND lower(a.action) = 'pdmr generate') AS pdmr_generate,
  (SELECT max(create_dt) FROM action_log a WHERE a.pillar = acc.pillar AND lower(a.action) = 'submit') AS submit
FROM acc
