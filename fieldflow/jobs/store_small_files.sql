SELECT * FROM (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS leaf, count(*) AS data_files, sum(length) AS bytes,
         CAST(sum(length) AS DOUBLE) / count(*) AS avg_bytes
  FROM store_files WHERE ends_with(split_part(path, '/', -1), '.parquet') GROUP BY leaf)
WHERE data_files >= 4 OR avg_bytes < 8192
