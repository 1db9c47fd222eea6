-- Newest generated file per pillar.
SELECT pillar, p_year, p_period, insert_time, p_file FROM (
  SELECT *, row_number() OVER (PARTITION BY pillar ORDER BY insert_time DESC, p_file DESC NULLS LAST,
                               p_year DESC NULLS LAST, p_period DESC NULLS LAST) AS rn
  FROM generated_files WHERE pillar IS NOT NULL AND insert_time IS NOT NULL
) WHERE rn = 1
