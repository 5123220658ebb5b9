WITH f AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS leaf, length FROM store_files WHERE path LIKE '%.parquet'),
l AS (SELECT leaf, count(*) AS n, sum(length)::BIGINT AS leaf_bytes, greatest(1, ceil(sum(length) / 131072.0))::BIGINT AS files_after FROM f GROUP BY leaf)
SELECT path, leaf, length, leaf_bytes, files_after FROM f JOIN l USING (leaf) WHERE n > files_after
