-- Newest file of every label, with the label's file count.
WITH n AS (SELECT meta_name, count(*) AS files FROM file_registry WHERE meta_name IS NOT NULL GROUP BY 1),
best AS (
  SELECT meta_name, file_name, insert_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY meta_name ORDER BY insert_dt DESC, file_name DESC NULLS LAST) AS rn
    FROM file_registry WHERE meta_name IS NOT NULL AND insert_dt IS NOT NULL
  ) WHERE rn = 1
)
SELECT n.meta_name, best.file_name, best.insert_dt, n.files FROM n LEFT JOIN best ON best.meta_name = n.meta_name
