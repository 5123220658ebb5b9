WITH f AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS leaf FROM store_files
           WHERE ends_with(split_part(path, '/', -1), '.parquet')),
t AS (SELECT path, CASE WHEN starts_with(split_part(leaf, '/', -1), '_object=скважина_') THEN 'well'
                        WHEN starts_with(split_part(leaf, '/', -1), '_object=коллектор_') THEN 'collector'
                        WHEN starts_with(split_part(leaf, '/', -1), '_pad_num=') THEN 'pad' END AS object_type FROM f),
c AS (SELECT t.object_type, t.path, fc.position, fc.column_name, fc.column_type
      FROM t JOIN (SELECT DISTINCT * FROM file_columns) fc ON t.path = fc.path WHERE t.object_type IS NOT NULL),
n AS (SELECT object_type, column_name, min((path, position)) AS first_seen,
             CASE WHEN count(DISTINCT column_type) = 1 THEN any_value(column_type) END AS column_type
      FROM c GROUP BY object_type, column_name)
SELECT object_type, CAST(row_number() OVER (PARTITION BY object_type ORDER BY first_seen) AS INTEGER) AS ordinal,
       column_name, column_type
FROM n
