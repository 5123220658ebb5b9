WITH f AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS leaf FROM store_files
           WHERE ends_with(split_part(path, '/', -1), '.parquet')),
t AS (SELECT path, leaf, CASE WHEN starts_with(split_part(leaf, '/', -1), '_object=скважина_') THEN 'well'
                              WHEN starts_with(split_part(leaf, '/', -1), '_object=коллектор_') THEN 'collector'
                              WHEN starts_with(split_part(leaf, '/', -1), '_pad_num=') THEN 'pad' END AS object_type FROM f),
c AS (SELECT t.object_type, t.leaf, fc.column_name, fc.column_type FROM t JOIN (SELECT DISTINCT * FROM file_columns) fc ON t.path = fc.path
      WHERE t.object_type IS NOT NULL)
SELECT object_type, column_name, list_sort(list_distinct(list(column_type))) AS types, count(DISTINCT leaf) AS leaves
FROM c GROUP BY object_type, column_name HAVING count(DISTINCT column_type) >= 2
