-- Generated files as pillar -> year -> period -> sorted files, '' for NULL keys.
WITH leaves AS (
  SELECT coalesce(pillar, '') AS pillar, coalesce(CAST(p_year AS VARCHAR), '') AS y, coalesce(p_period, '') AS p,
         list(p_file ORDER BY p_file NULLS FIRST) AS files
  FROM generated_files GROUP BY 1, 2, 3
), years AS (
  SELECT pillar, y, map_from_entries(list({'k': p, 'v': files})) AS periods FROM leaves GROUP BY 1, 2
)
SELECT pillar, map_from_entries(list({'k': y, 'v': periods})) AS tree FROM years GROUP BY 1
