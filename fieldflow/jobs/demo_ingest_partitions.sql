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
  FROM l WHERE kind = 'row'),
e AS (
  SELECT *, lower(trim(object_type)) AS _type, lower(trim(site)) AS _site, trim(omds_uid) AS _uid FROM r),
v AS (
  SELECT *, coalesce(_uid IS NOT NULL AND _uid <> '', false) AS has_uid,
         coalesce(_type IN ('well', 'collector', 'pump'), false) AS known_type,
         coalesce(pressure IS NULL OR pressure BETWEEN 0 AND 400, false) AS pressure_range FROM e),
d AS (SELECT *, CAST(timezone('Europe/Moscow', to_timestamp(floor(omds_ts))) AS DATE) AS ld FROM v),
b AS (SELECT *, CAST(date_trunc('month', ld) + INTERVAL (10 * ((day(ld) - 1) // 10)) DAY AS DATE) AS lo FROM d),
h AS (SELECT *, CAST(least(lo + INTERVAL 10 DAY, date_trunc('month', ld) + INTERVAL 1 MONTH) AS DATE) AS hi FROM b),
lab AS (SELECT *, year(lo) || '-' || year(hi) AS _year, month(lo) || '-' || month(hi) AS _month,
               day(lo) || '-' || day(hi) AS _day,
               epoch(timezone('Europe/Moscow', CAST(lo AS TIMESTAMP)))::BIGINT || '-' || epoch(timezone('Europe/Moscow', CAST(hi AS TIMESTAMP)))::BIGINT AS _time_range
        FROM h)
SELECT _year, _month, _day, _time_range, 10 AS x, 20 AS y, count(*) AS rows FROM lab WHERE omds_ts IS NOT NULL
GROUP BY _year, _month, _day, _time_range
