WITH l AS (
  SELECT file_name, line_no, line,
         CASE WHEN trim(line, ' '||chr(9)||chr(13)||chr(10)) = '' THEN 'blank'
              WHEN json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT' THEN 'row'
              ELSE 'malformed' END AS kind,
         TRY_CAST(regexp_extract(file_name, '^(.*)\.jsonl$', 1) AS DOUBLE) AS file_ts
  FROM landing_lines WHERE file_name NOT LIKE '%/%' AND ends_with(file_name, '.jsonl')),
o AS (SELECT *, CASE WHEN kind = 'row' THEN TRY_CAST(line->>'$.omds_ts' AS DOUBLE) END AS own_ts FROM l)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed,
       count(*) FILTER (WHERE kind = 'row' AND own_ts IS NULL) AS no_own_time,
       any_value(file_ts) AS file_time,
       min(CASE WHEN kind = 'row' THEN coalesce(own_ts, file_ts) END) AS min_ts,
       max(CASE WHEN kind = 'row' THEN coalesce(own_ts, file_ts) END) AS max_ts
FROM o GROUP BY file_name
