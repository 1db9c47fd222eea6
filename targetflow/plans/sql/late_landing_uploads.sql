-- Landing rows uploaded after the planning cycle passed their snapshot, per pillar and snapshot.
WITH l AS (
  SELECT t.pillar, t.snapshot, t.gsv, t.insert_time,
         CASE WHEN c.p_year IS NULL THEN NULL WHEN c.p_value > 1 THEN printf('%dP%02d', c.p_year, c.p_value - 1)
              WHEN c.p_value = 1 THEN printf('%dP13', c.p_year - 1) END AS cycle
  FROM landing_targets t LEFT JOIN fiscal_calendar c ON c.date = CAST(t.insert_time AS DATE)
  WHERE t.snapshot IS NOT NULL
)
SELECT pillar, snapshot, count(*) AS rows, count(*) FILTER (WHERE cycle > snapshot) AS late_rows,
       sum(gsv) FILTER (WHERE cycle > snapshot) AS late_gsv,
       max(cycle) FILTER (WHERE cycle > snapshot) AS latest_upload_cycle,
       max(insert_time) FILTER (WHERE cycle > snapshot) AS last_late_insert
FROM l GROUP BY pillar, snapshot
HAVING count(*) FILTER (WHERE cycle > snapshot) > 0
