WITH l AS (
  SELECT file_name, line_no, line,
         CASE WHEN trim(line, ' '||chr(9)||chr(13)||chr(10)) = '' THEN 'blank'
              WHEN json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT' THEN 'row'
              ELSE 'malformed' END AS kind,
         TRY_CAST(regexp_extract(file_name, '^(.*)\.jsonl$', 1) AS DOUBLE) AS file_ts
  FROM landing_lines WHERE file_name NOT LIKE '%/%' AND ends_with(file_name, '.jsonl')),
r AS (
  SELECT file_name, line_no, line, file_ts,
         TRY_CAST(line->>'$.omds_ts' AS DOUBLE) AS own_ts,
         coalesce(TRY_CAST(line->>'$.omds_ts' AS DOUBLE), file_ts) AS omds_ts,
         line->>'$.firmware' AS firmware, TRY_CAST(line->'$.geo' AS STRUCT(lat DOUBLE, lon DOUBLE)) AS geo,
         line->>'$.note' AS note, line->>'$.object' AS object, line->>'$.object_type' AS object_type,
         TRY_CAST(line->>'$.omds_hash' AS BIGINT) AS omds_hash, line->>'$.omds_status' AS omds_status,
         line->>'$.omds_uid' AS omds_uid, line->>'$.pad' AS pad, TRY_CAST(line->>'$.pressure' AS DOUBLE) AS pressure,
         line->>'$.site' AS site, TRY_CAST(line->>'$.status_code' AS BIGINT) AS status_code,
         TRY_CAST(line->'$.tags' AS VARCHAR[]) AS tags, TRY_CAST(line->>'$.temperature' AS DOUBLE) AS temperature
  FROM l WHERE kind = 'row')
SELECT strftime(CAST(timezone('Europe/Moscow', to_timestamp(floor(file_ts))) AS DATE), '%Y-%m-%d') AS day, count(*) AS rows,
       avg(file_ts - own_ts) AS avg_lag, max(file_ts - own_ts) AS max_lag,
       count(*) FILTER (WHERE file_ts - own_ts > 86400) AS late_rows
FROM r WHERE own_ts > 0 GROUP BY day
