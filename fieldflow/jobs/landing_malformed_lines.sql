WITH l AS (
  SELECT file_name, line_no, line,
         CASE WHEN trim(line, ' '||chr(9)||chr(13)||chr(10)) = '' THEN 'blank'
              WHEN json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT' THEN 'row'
              ELSE 'malformed' END AS kind,
         TRY_CAST(regexp_extract(file_name, '^(.*)\.jsonl$', 1) AS DOUBLE) AS file_ts
  FROM landing_lines WHERE file_name NOT LIKE '%/%' AND ends_with(file_name, '.jsonl'))
SELECT file_name, line_no, line FROM l WHERE kind = 'malformed'
