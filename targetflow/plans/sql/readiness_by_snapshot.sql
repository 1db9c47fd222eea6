-- Readiness of both scopes for every snapshot.
SELECT snapshot, 'ALL' AS scope, sum(is_submit) AS submitted, count(DISTINCT pillar) AS pillars,
       sum(is_submit) = count(DISTINCT pillar) AS ready
FROM submissions WHERE snapshot IS NOT NULL GROUP BY snapshot
UNION ALL
SELECT snapshot, 'OMNI_ALL', sum(CASE WHEN o THEN is_submit END), count(DISTINCT CASE WHEN o THEN pillar END),
       sum(CASE WHEN o THEN is_submit END) = count(DISTINCT CASE WHEN o THEN pillar END)
FROM (SELECT *, (starts_with(pillar, 'OMNI') OR pillar = 'DOUYIN') AS o FROM submissions)
WHERE snapshot IS NOT NULL GROUP BY snapshot
