WITH f AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS leaf FROM store_files
           WHERE ends_with(split_part(path, '/', -1), '.parquet'))
SELECT leaf, column_name, column_type, count(DISTINCT f.path) AS files_with, CAST(min(position) AS INTEGER) AS first_position
FROM f JOIN (SELECT DISTINCT * FROM file_columns) c ON f.path = c.path
GROUP BY leaf, column_name, column_type
