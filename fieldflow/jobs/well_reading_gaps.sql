WITH t AS (SELECT DISTINCT _object, _time FROM well_store WHERE _sourcename = 'adku'),
l AS (SELECT _object, lag(_time) OVER (PARTITION BY _object ORDER BY _time) AS gap_start, _time AS gap_end FROM t)
SELECT _object, gap_start, gap_end, CAST((gap_end - gap_start) // 60000 AS BIGINT) AS gap_minutes
FROM l WHERE gap_end - gap_start > 10800000
