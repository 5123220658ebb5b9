SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS leaf, count(*) AS data_files, sum(length) AS bytes
FROM store_files WHERE ends_with(split_part(path, '/', -1), '.parquet') GROUP BY leaf
