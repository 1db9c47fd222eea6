-- Per account, its submissions at the latest time, ties kept, ordered by uid.
WITH l AS (
  SELECT s.* FROM action_log s
  JOIN (SELECT pillar, max(create_dt) AS m FROM action_log
        WHERE lower(action) = 'submit' AND lower(module) = 'pdmr' AND pillar IS NOT NULL AND create_dt IS NOT NULL
        GROUP BY pillar) x ON x.pillar = s.pillar AND x.m = s.create_dt
  WHERE lower(s.action) = 'submit' AND lower(s.module) = 'pdmr'
)
SELECT pillar, list({'message': 'submit', 'date': create_dt, 'pillar': pillar, 'uid': uid} ORDER BY uid NULLS FIRST) AS entries
FROM l GROUP BY pillar
