-- Newest registered file with the label.
SELECT file_name, insert_dt FROM file_registry
WHERE meta_name = '${label}' AND insert_dt IS NOT NULL
ORDER BY insert_dt DESC, file_name DESC NULLS LAST LIMIT 1
