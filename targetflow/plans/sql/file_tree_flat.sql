-- Generated files per pillar, year and period, sorted, with their count.
SELECT pillar, p_year, p_period, list(p_file ORDER BY p_file NULLS FIRST) AS files, count(*) AS file_count
FROM generated_files GROUP BY ALL
